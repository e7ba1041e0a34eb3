"""Market questions and row parsers against their reference SQL at sf0.01."""

import math

import duckdb
import pytest

from flatlens.plans import listing_jobs as LJ
from flatlens.plans import market_jobs as MJ
from flatlens.plans import oracle_sql as O
from flatlens.plans import page_jobs as PJ
from flatlens.plans import stream_jobs as SJ

CASES = {
    "coerce_numeric": (LJ.coerce_numeric, O.COERCE_NUMERIC_SQL),
    "null_out_of_range": (LJ.null_out_of_range, O.NULL_OUT_OF_RANGE_SQL),
    "parse_floor_info": (LJ.parse_floor_info, O.PARSE_FLOOR_INFO_SQL),
    "cleaning_rejects": (LJ.cleaning_rejects, O.CLEANING_REJECTS_SQL),
    "cleaning_funnel": (LJ.cleaning_funnel, O.CLEANING_FUNNEL_SQL),
    "completeness_profile": (LJ.completeness_profile, O.COMPLETENESS_PROFILE_SQL),
    "pending_details": (PJ.pending_details, O.PENDING_DETAILS_SQL),
    "detail_fetch_outcomes": (PJ.detail_fetch_outcomes, O.DETAIL_FETCH_OUTCOMES_SQL),
    "listing_price_history": (LJ.listing_price_history, O.LISTING_PRICE_HISTORY_SQL),
    "price_tier": (MJ.price_tier, O.PRICE_TIER_SQL),
    "area_band": (MJ.area_band, O.AREA_BAND_SQL),
    "collapse_rare_house_type": (MJ.collapse_rare_house_type, O.COLLAPSE_RARE_HOUSE_TYPE_SQL),
    "collapse_rare_bathroom": (MJ.collapse_rare_bathroom, O.COLLAPSE_RARE_BATHROOM_SQL),
    "district_code": (MJ.district_code, O.DISTRICT_CODE_SQL),
    "q1_district_prices": (MJ.q1_district_prices, O.Q1_DISTRICT_PRICES_SQL),
    "q2_rooms_spearman": (MJ.q2_rooms_spearman, O.Q2_ROOMS_SPEARMAN_SQL),
    "q3_floor_level_prices": (MJ.q3_floor_level_prices, O.Q3_FLOOR_LEVEL_PRICES_SQL),
    "q4_building_type_prices": (MJ.q4_building_type_prices, O.Q4_BUILDING_TYPE_PRICES_SQL),
    "q5_top_microdistricts": (MJ.q5_top_microdistricts, O.Q5_TOP_MICRODISTRICTS_SQL),
    "q6_build_year_prices": (MJ.q6_build_year_prices, O.Q6_BUILD_YEAR_PRICES_SQL),
    "top_complexes_by_price": (MJ.top_complexes_by_price, O.TOP_COMPLEXES_BY_PRICE_SQL),
    "hierarchy_counts": (MJ.hierarchy_counts, O.HIERARCHY_COUNTS_SQL),
    "histogram_build_year": (MJ.histogram_build_year, O.HISTOGRAM_BUILD_YEAR_SQL),
    "correlation_pairwise": (MJ.correlation_pairwise, O.CORRELATION_PAIRWISE_SQL),
    "describe_numeric": (MJ.describe_numeric, O.DESCRIBE_NUMERIC_SQL),
    "segment_premium": (MJ.segment_premium, O.SEGMENT_PREMIUM_SQL),
    "correlation_listwise": (MJ.correlation_listwise, O.CORRELATION_LISTWISE_SQL),
    "correlation_guarded": (MJ.correlation_guarded, O.CORRELATION_GUARDED_SQL),
    "market_summary": (MJ.market_summary, O.MARKET_SUMMARY_SQL),
    "crosstab_room_mix": (MJ.crosstab_room_mix, O.CROSSTAB_ROOM_MIX_SQL),
    "filter_build_year_window": (LJ.filter_build_year_window, O.FILTER_BUILD_YEAR_WINDOW_SQL),
    "district_rank": (MJ.district_rank, O.DISTRICT_RANK_SQL),
    "extreme_cohorts": (MJ.extreme_cohorts, O.EXTREME_COHORTS_SQL),
    "district_price_gap": (MJ.district_price_gap, O.DISTRICT_PRICE_GAP_SQL),
    "building_type_premium": (MJ.building_type_premium, O.BUILDING_TYPE_PREMIUM_SQL),
    "correlation_verdict": (MJ.correlation_verdict, O.CORRELATION_VERDICT_SQL),
    "infer_newbuild_from_text": (LJ.infer_newbuild_from_text, O.INFER_NEWBUILD_FROM_TEXT_SQL),
    "label_legacy_listings": (LJ.label_legacy_listings, O.LABEL_LEGACY_LISTINGS_SQL),
    "newbuild_rule_agreement": (LJ.newbuild_rule_agreement, O.NEWBUILD_RULE_AGREEMENT_SQL),
    "clean_legacy_listings": (LJ.clean_legacy_listings, O.CLEAN_LEGACY_LISTINGS_SQL),
    "conform_schema": (LJ.conform_schema, O.CONFORM_SCHEMA_SQL),
    "parse_title": (LJ.parse_title, O.PARSE_TITLE_SQL),
    "histogram_iqr": (MJ.histogram_iqr, O.HISTOGRAM_IQR_SQL),
    "histogram_density_by_segment": (MJ.histogram_density_by_segment, O.HISTOGRAM_DENSITY_BY_SEGMENT_SQL),
    "scatter_points": (MJ.scatter_points, O.SCATTER_POINTS_SQL),
    "comparable_listings": (MJ.comparable_listings, O.COMPARABLE_LISTINGS_SQL),
    "dedup_detail_attempts_stream": (SJ.dedup_detail_attempts_stream, O.DEDUP_DETAIL_ATTEMPTS_STREAM_SQL),
}


def _norm(rows):
    def v(x):
        if isinstance(x, float):
            return None if math.isnan(x) else round(x, 6)
        if getattr(x, "tzinfo", None) is not None:
            return x.replace(tzinfo=None)
        return x

    return sorted((tuple(v(x) for x in r) for r in rows), key=repr)


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference(spark, sf001, name):
    job, sql = CASES[name]
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("listing_rows", "legacy_rows", "detail_attempts", "result_pages", "crawls"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{sf001}/{t}.parquet'")
    expected = con.execute(sql).fetchall()
    got = job(spark, sf001).collect()
    assert _norm(got) == _norm(expected)
