"""Reference SQL (DuckDB dialect) that states what the listing jobs return.

The SQL reads the source tables as views under their own names (``listing_rows``,
``legacy_rows``, ...). It is an independent statement of the cleaning rules, used by the
tests to check the Spark jobs; nothing in the jobs runs it. Each constant names the
result it computes.
"""

from __future__ import annotations

# Unicode white space as Python and Java see it (RE2 character class body).
_WS = r"\t\n\x0b\x0c\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"


def strip_sql(x: str) -> str:
    return f"regexp_replace({x}, '^[{_WS}]+|[{_WS}]+$', '', 'g')"


def decimal_sql(x: str) -> str:
    t = strip_sql(x)
    d = f"TRY_CAST({t} AS DOUBLE)"
    return (
        f"(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+(\\.[0-9]*)?([eE][+-]?[0-9]+)?') "
        f"AND isfinite({d}) THEN {d} END)"
    )


def whole_long_sql(x: str) -> str:
    t = strip_sql(x)
    d = decimal_sql(x)
    return (
        f"(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS BIGINT) "
        f"WHEN {d} = floor({d}) AND abs({d}) < 9.2e18 THEN CAST({d} AS BIGINT) END)"
    )


def whole_int_sql(x: str) -> str:
    v = whole_long_sql(x)
    return f"(CASE WHEN {v} BETWEEN -2147483648 AND 2147483647 THEN CAST({v} AS INTEGER) END)"


def flag_sql(x: str) -> str:
    return f"coalesce(lower({strip_sql(x)}) IN ('true', '1', 'yes', '1.0'), false)"


def text_null_sql(x: str) -> str:
    t = strip_sql(x)
    return f"(CASE WHEN {t} NOT IN ('', 'nan', 'None') THEN {t} END)"


def floors_sql(x: str) -> tuple[str, str]:
    t = strip_sql(x)
    ws = f"[{_WS}]*"
    of = f"'^([0-9]+){ws}из{ws}([0-9]+)'"
    sl = f"'^([0-9]+){ws}/{ws}([0-9]+)'"
    cur = f"TRY_CAST(nullif(regexp_extract({t}, '^([0-9]+)', 1), '') AS INTEGER)"
    tot = (
        f"TRY_CAST(CASE WHEN regexp_matches({t}, {of}) THEN regexp_extract({t}, {of}, 2) "
        f"WHEN regexp_matches({t}, {sl}) THEN regexp_extract({t}, {sl}, 2) END AS INTEGER)"
    )
    return cur, tot


_DISTRICTS = (
    "Алатауский", "Алмалинский", "Ауэзовский", "Бостандыкский",
    "Жетысуский", "Медеуский", "Наурызбайский", "Турксибский",
)


def district_sql(x: str) -> str:
    whens = " ".join(f"WHEN contains({x}, '{d}') THEN '{d} р-н'" for d in _DISTRICTS)
    return f"(CASE WHEN {x} IS NULL THEN 'Прочее' {whens} ELSE 'Прочее' END)"


def _parsed_sql(table: str, legacy: bool) -> str:
    cur, tot = floors_sql("floor_info")
    if legacy:
        facts = (
            "NULL::VARCHAR AS listing_id, false AS is_newbuild_flag, "
            "NULL::INTEGER AS build_year, NULL::DOUBLE AS ceiling_height, "
            "NULL::VARCHAR AS residential_complex, NULL::VARCHAR AS house_type, "
            "NULL::VARCHAR AS bathroom, NULL::VARCHAR AS developer"
        )
    else:
        y = whole_int_sql("build_year")
        h = decimal_sql("ceiling_height")
        facts = (
            f"listing_id, {flag_sql('is_newbuild')} AS is_newbuild_flag, "
            f"(CASE WHEN {y} BETWEEN 1900 AND 2031 THEN {y} END) AS build_year, "
            f"(CASE WHEN {h} BETWEEN 1.5 AND 6.0 THEN {h} END) AS ceiling_height, "
            + ", ".join(
                f"{text_null_sql(c)} AS {c}"
                for c in ("residential_complex", "house_type", "bathroom", "developer")
            )
        )
    return (
        f"SELECT row_no, listing_url, title, description_snippet, district AS district_raw, "
        f"address, {cur} AS current_floor, {tot} AS total_floors, "
        f"{whole_long_sql('price_kzt')} AS price_kzt, {decimal_sql('area_m2')} AS area_m2, "
        f"{whole_int_sql('rooms')} AS rooms, {facts} FROM {table}"
    )


def cleaned_sql(table: str = "listing_rows", legacy: bool = False, newbuild: str | None = None) -> str:
    """SELECT over the cleaned listings of ``table``; ``newbuild`` overrides the flag."""
    flag = newbuild or "is_newbuild_flag"
    return f"""
WITH parsed AS ({_parsed_sql(table, legacy)}),
req AS (SELECT * FROM parsed WHERE price_kzt IS NOT NULL AND area_m2 IS NOT NULL),
by_url AS (
  SELECT * FROM req
  QUALIFY row_number() OVER (PARTITION BY listing_url ORDER BY row_no) = 1),
by_content AS (
  SELECT * FROM by_url
  QUALIFY row_number() OVER (PARTITION BY price_kzt, area_m2, address ORDER BY row_no) = 1),
hard AS (
  SELECT * FROM by_content
  WHERE area_m2 >= 10 AND price_kzt > 0 AND price_kzt <= 1000000000),
bounds AS (
  SELECT quantile_cont(price_kzt, 0.01) AS p01, quantile_cont(price_kzt, 0.99) AS p99 FROM hard),
trimmed AS (
  SELECT hard.*, bounds.p01, bounds.p99 FROM hard, bounds
  WHERE price_kzt BETWEEN bounds.p01 AND bounds.p99),
med AS (SELECT CAST(round_even(median(rooms), 0) AS INTEGER) AS m FROM trimmed)
SELECT row_no, listing_id, listing_url, {flag} AS is_newbuild, price_kzt, area_m2,
  coalesce(rooms, med.m) AS rooms, {district_sql('district_raw')} AS district,
  coalesce(address, 'Неизвестный') AS address, current_floor, total_floors, build_year,
  ceiling_height, residential_complex, house_type, bathroom, developer,
  round_even(price_kzt::DOUBLE / area_m2, 0) AS price_per_m2,
  title, coalesce(description_snippet, '') AS description_snippet, address AS raw_address,
  rooms IS NULL AND med.m IS NOT NULL AS rooms_imputed, p01, p99
FROM trimmed, med
"""


CLEANED_LISTINGS_SQL = cleaned_sql()

# Output columns of the cleaned listing table, in order.
_CLEAN_OUT = (
    "row_no, listing_id, listing_url, is_newbuild, price_kzt, area_m2, rooms, district, "
    "address, current_floor, total_floors, build_year, ceiling_height, residential_complex, "
    "house_type, bathroom, developer, price_per_m2"
)

CLEAN_LISTINGS_SQL = f"SELECT {_CLEAN_OUT} FROM ({CLEANED_LISTINGS_SQL})"


def over_cleaned(select: str) -> str:
    """Wrap a SELECT (or WITH ... SELECT) that reads a relation named ``cleaned``."""
    if select.lstrip().upper().startswith("WITH "):
        return f"WITH cleaned AS ({CLEANED_LISTINGS_SQL}), {select.lstrip()[5:]}"
    return f"WITH cleaned AS ({CLEANED_LISTINGS_SQL}) {select}"


# ------------------------------------------------------------ raw-row statements

COERCE_BOOLEAN_SQL = (
    f"SELECT row_no, {flag_sql('is_newbuild')} AS is_newbuild, "
    f"{flag_sql('detail_fetched')} AS detail_fetched FROM listing_rows"
)
COERCE_NUMERIC_SQL = (
    f"SELECT row_no, {whole_long_sql('price_kzt')} AS price_kzt, {decimal_sql('area_m2')} AS area_m2, "
    f"{whole_int_sql('rooms')} AS rooms FROM listing_rows"
)
LISTING_PRICE_HISTORY_SQL = f"""
WITH priced AS (
  SELECT listing_id, row_no, price_kzt,
    row_number() OVER (PARTITION BY listing_id ORDER BY row_no)
    - row_number() OVER (PARTITION BY listing_id, price_kzt ORDER BY row_no) AS island
  FROM (SELECT listing_id, row_no, {whole_long_sql('price_kzt')} AS price_kzt FROM listing_rows)
  WHERE price_kzt > 0 AND price_kzt <= 1000000000),
periods AS (
  SELECT listing_id, price_kzt, min(row_no) AS first_row_no, max(row_no) AS last_row_no, count(*) AS sightings
  FROM priced GROUP BY listing_id, price_kzt, island)
SELECT listing_id, row_number() OVER w AS period, price_kzt, first_row_no, last_row_no, sightings,
  lead(price_kzt) OVER w IS NULL AS is_current,
  100.0::DOUBLE * (price_kzt - lag(price_kzt) OVER w) / lag(price_kzt) OVER w AS change_pct
FROM periods WINDOW w AS (PARTITION BY listing_id ORDER BY first_row_no)
"""
NULL_OUT_OF_RANGE_SQL = (
    f"SELECT row_no, CASE WHEN {whole_int_sql('build_year')} BETWEEN 1900 AND 2031 "
    f"THEN {whole_int_sql('build_year')} END AS build_year, "
    f"CASE WHEN {decimal_sql('ceiling_height')} BETWEEN 1.5 AND 6.0 "
    f"THEN {decimal_sql('ceiling_height')} END AS ceiling_height FROM listing_rows"
)
NORMALIZE_TEXT_NULLS_SQL = "SELECT row_no, " + ", ".join(
    f"{text_null_sql(c)} AS {c}" for c in ("residential_complex", "house_type", "bathroom", "developer")
) + " FROM listing_rows"
NORMALIZE_DISTRICT_SQL = f"SELECT row_no, {district_sql('district')} AS district FROM listing_rows"
FILL_CONSTANTS_SQL = (
    "SELECT row_no, coalesce(address, 'Неизвестный') AS address, "
    "coalesce(description_snippet, '') AS description_snippet FROM listing_rows"
)
_CUR, _TOT = floors_sql("floor_info")
PARSE_FLOOR_INFO_SQL = (
    f"SELECT 'listing' AS source, row_no, {_CUR} AS current_floor, {_TOT} AS total_floors FROM listing_rows "
    f"UNION ALL SELECT 'legacy', row_no, {_CUR}, {_TOT} FROM legacy_rows"
)
DROP_MISSING_REQUIRED_SQL = (
    f"SELECT row_no, price_kzt, area_m2 FROM ({COERCE_NUMERIC_SQL}) "
    "WHERE price_kzt IS NOT NULL AND area_m2 IS NOT NULL"
)
DEDUP_BY_URL_SQL = (
    f"SELECT p.row_no, l.listing_url FROM ({DROP_MISSING_REQUIRED_SQL}) p JOIN listing_rows l USING (row_no) "
    "QUALIFY row_number() OVER (PARTITION BY l.listing_url ORDER BY p.row_no) = 1"
)
DEDUP_BY_CONTENT_SQL = (
    f"SELECT u.row_no, p.price_kzt, p.area_m2, l.address FROM ({DEDUP_BY_URL_SQL}) u "
    f"JOIN ({DROP_MISSING_REQUIRED_SQL}) p USING (row_no) JOIN listing_rows l USING (row_no) "
    "QUALIFY row_number() OVER (PARTITION BY p.price_kzt, p.area_m2, l.address ORDER BY u.row_no) = 1"
)
FILTER_HARD_OUTLIERS_SQL = (
    f"SELECT row_no, price_kzt, area_m2 FROM ({DEDUP_BY_CONTENT_SQL}) "
    "WHERE area_m2 >= 10 AND price_kzt > 0 AND price_kzt <= 1000000000"
)
TRIM_PERCENTILES_SQL = over_cleaned("SELECT row_no, price_kzt, p01, p99 FROM cleaned")
IMPUTE_MEDIAN_SQL = over_cleaned("SELECT row_no, rooms, rooms_imputed AS imputed FROM cleaned")
PRICE_PER_M2_SQL = over_cleaned("SELECT row_no, price_per_m2 FROM cleaned")
CAP_LISTINGS_SQL = (
    "SELECT row_no, listing_id, listing_url, price_kzt FROM listing_rows ORDER BY row_no LIMIT 2000"
)
_FUNNEL_COUNTS = f"""
SELECT 0 AS ordinal, 'load' AS stage, (SELECT count(*) FROM listing_rows) AS rows_left
UNION ALL SELECT 1, 'required', (SELECT count(*) FROM ({DROP_MISSING_REQUIRED_SQL}))
UNION ALL SELECT 2, 'dedup', (SELECT count(*) FROM ({DEDUP_BY_CONTENT_SQL}))
UNION ALL SELECT 3, 'hard_outliers', (SELECT count(*) FROM ({FILTER_HARD_OUTLIERS_SQL}))
UNION ALL SELECT 4, 'percentiles', (SELECT count(*) FROM ({CLEANED_LISTINGS_SQL}))
"""
CLEANING_FUNNEL_SQL = f"""
WITH f AS ({_FUNNEL_COUNTS}),
g AS (SELECT *, lag(rows_left) OVER (ORDER BY ordinal) AS prev,
             first_value(rows_left) OVER (ORDER BY ordinal) AS first_rows FROM f)
SELECT CAST(ordinal AS INTEGER) AS ordinal, stage, CAST(rows_left AS BIGINT) AS rows_left,
  CAST(coalesce(prev - rows_left, 0) AS BIGINT) AS removed,
  CASE WHEN prev IS NULL OR prev = 0 THEN 0.0 ELSE 100.0 * (prev - rows_left) / prev END AS removed_pct,
  first_rows < 500 AS small_input
FROM g
"""
CLEANING_REJECTS_SQL = f"""
SELECT l.row_no, l.listing_url,
  CASE WHEN r.row_no IS NULL THEN 'missing_required'
       WHEN u.row_no IS NULL THEN 'duplicate_url'
       WHEN c.row_no IS NULL THEN 'duplicate_content'
       WHEN h.row_no IS NULL THEN 'hard_outlier'
       ELSE 'price_tail' END AS reason
FROM listing_rows l
LEFT JOIN ({DROP_MISSING_REQUIRED_SQL}) r USING (row_no)
LEFT JOIN ({DEDUP_BY_URL_SQL}) u USING (row_no)
LEFT JOIN ({DEDUP_BY_CONTENT_SQL}) c USING (row_no)
LEFT JOIN ({FILTER_HARD_OUTLIERS_SQL}) h USING (row_no)
WHERE l.row_no NOT IN (SELECT row_no FROM ({CLEANED_LISTINGS_SQL}))
"""
_MISSING_TOKENS = "('', 'nan', 'NaN', 'NA', 'None')"
_RAW_TEXT_COLUMNS = (
    "source_file", "listing_id", "is_newbuild", "title", "price_kzt", "district", "address",
    "floor_info", "area_m2", "rooms", "build_year", "residential_complex", "house_type",
    "ceiling_height", "bathroom", "developer", "description_snippet", "listing_url",
    "detail_fetched",
)
COMPLETENESS_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", CAST(count(*) - count_if({c} IS NULL OR {strip_sql(c)} IN {_MISSING_TOKENS}) AS BIGINT) AS filled, "
    f"CAST(count_if({c} IS NULL OR {strip_sql(c)} IN {_MISSING_TOKENS}) AS BIGINT) AS missing, "
    f"CASE WHEN count(*) > 0 THEN 100.0 * count_if({c} IS NULL OR {strip_sql(c)} IN {_MISSING_TOKENS}) / count(*) ELSE 0.0 END AS missing_pct "
    f"FROM listing_rows"
    for c in _RAW_TEXT_COLUMNS
)
PENDING_DETAILS_SQL = (
    f"SELECT row_no, listing_url FROM listing_rows WHERE NOT {flag_sql('detail_fetched')} "
    "AND listing_url NOT IN (SELECT listing_url FROM detail_attempts WHERE listing_url IS NOT NULL)"
)
DETAIL_FETCH_OUTCOMES_SQL = """
WITH a AS (SELECT DISTINCT ON (attempt_id) * FROM detail_attempts ORDER BY attempt_id),
s AS (SELECT *, coalesce(http_status = 200 AND html IS NOT NULL, false) AS ok FROM a)
SELECT listing_url, CAST(count(*) AS BIGINT) AS attempts, CAST(count_if(NOT ok) AS BIGINT) AS failures,
  CAST(min(CASE WHEN ok THEN attempt_no END) AS INTEGER) AS first_success_attempt_no,
  min(CASE WHEN ok THEN attempt_no END) IS NOT NULL AS succeeded,
  CAST(arg_max({'s': http_status, 'e': error}, (fetched_at, attempt_id)).s AS INTEGER) AS last_status,
  arg_max({'s': http_status, 'e': error}, (fetched_at, attempt_id)).e AS last_error,
  min(fetched_at) AS first_at, max(fetched_at) AS last_at
FROM s GROUP BY listing_url
"""

# ------------------------------------------------------------ cleaned-table statements

MARKET_SEGMENT_SQL = over_cleaned(
    "SELECT row_no, CASE WHEN is_newbuild THEN 'Новостройка' ELSE 'Вторичка' END AS market_segment, "
    "CAST(CASE WHEN is_newbuild THEN 1 ELSE 0 END AS INTEGER) AS segment_code FROM cleaned"
)
BUILD_YEAR_BUCKET_SQL = over_cleaned(
    "SELECT row_no, CASE WHEN build_year IS NULL THEN 'Не указан' WHEN build_year >= 2024 THEN '2024 и новее' "
    "WHEN build_year >= 2020 THEN '2020–2023' WHEN build_year >= 2016 THEN '2016–2019' "
    "WHEN build_year >= 2010 THEN '2010–2015' WHEN build_year >= 2000 THEN '2000–2009' "
    "ELSE 'до 2000' END AS build_year_bucket FROM cleaned"
)
_FLOOR_LEVEL = (
    "CASE WHEN current_floor IS NULL THEN NULL WHEN current_floor = 1 THEN 'First' "
    "WHEN total_floors IS NOT NULL AND current_floor = total_floors THEN 'Last' ELSE 'Middle' END"
)
_BUILDING_TYPE = (
    "CASE WHEN total_floors <= 5 THEN 'Khrushchevka (≤5 floors)' WHEN total_floors <= 11 "
    "THEN 'Mid-rise (6-11 floors)' WHEN total_floors >= 12 THEN 'Modern High-rise (12+ floors)' END"
)
FLOOR_LEVEL_SQL = over_cleaned(f"SELECT row_no, {_FLOOR_LEVEL} AS floor_level FROM cleaned")
BUILDING_TYPE_SQL = over_cleaned(f"SELECT row_no, {_BUILDING_TYPE} AS building_type FROM cleaned")
_ROOMS_LABEL = "CASE WHEN rooms IS NULL THEN NULL WHEN rooms = 0 THEN 'Студия' ELSE CAST(rooms AS VARCHAR) || ' комн.' END"
_ROOMS_CAT = (
    "CASE WHEN rooms IS NULL THEN NULL WHEN least(greatest(rooms, 0), 6) = 0 THEN 'Студия' "
    "WHEN least(greatest(rooms, 0), 6) = 6 THEN '6+ комн.' "
    "ELSE CAST(least(greatest(rooms, 0), 6) AS VARCHAR) || ' комн.' END"
)
ROOM_CATEGORIES_SQL = over_cleaned(
    f"SELECT row_no, {_ROOMS_LABEL} AS rooms_label, {_ROOMS_CAT} AS rooms_cat FROM cleaned"
)
FLOOR_RATIO_SQL = over_cleaned(
    "SELECT row_no, CASE WHEN current_floor IS NOT NULL AND total_floors IS NOT NULL AND total_floors > 0 "
    "THEN current_floor::DOUBLE / total_floors END AS floor_ratio FROM cleaned"
)
HAS_COMPLEX_SQL = over_cleaned(
    f"SELECT row_no, residential_complex IS NOT NULL AND {strip_sql('residential_complex')} <> '' "
    "AS has_complex FROM cleaned"
)
_MICRO = strip_sql("split_part(address, ',', 1)")
EXTRACT_MICRODISTRICT_SQL = over_cleaned(f"SELECT row_no, {_MICRO} AS microdistrict FROM cleaned")
DISTRICT_CODE_SQL = over_cleaned(
    "SELECT row_no, district, CAST(dense_rank() OVER (ORDER BY district COLLATE \"binary\") - 1 AS INTEGER) "
    "AS district_code FROM cleaned"
)


def _quantile_bins(column: str, labels: tuple, out: str) -> str:
    k = len(labels)
    qs = ", ".join(str(i / k) for i in range(k + 1))
    cases = " ".join(
        f"WHEN {column} <= e[{i + 2}] THEN '{lab}'" for i, lab in enumerate(labels)
    )
    return over_cleaned(
        f"SELECT row_no, CASE WHEN len(list_distinct(e)) = {k + 1} THEN CASE {cases} END END AS {out} "
        f"FROM cleaned, (SELECT quantile_cont({column}, [{qs}]) AS e FROM cleaned)"
    )


PRICE_TIER_SQL = _quantile_bins(
    "price_per_m2", ("Недорогой сегмент", "Средний сегмент", "Премиум сегмент"), "price_tier"
)
AREA_BAND_SQL = _quantile_bins(
    "area_m2", ("Маленькая", "Ниже средней", "Выше средней", "Большая"), "area_band"
)


def _collapse(column: str, out: str, min_count: int, share: float, rare: str, protect: bool) -> str:
    v = f"coalesce({column}, 'Не указано')"
    keep = "c.n >= greatest(" + str(min_count) + f", floor((SELECT count(*) FROM cleaned) * {share}))"
    if protect:
        keep = f"({keep} OR v = 'Не указано')"
    return over_cleaned(
        f"SELECT row_no, CASE WHEN {keep} THEN v ELSE '{rare}' END AS {out} FROM "
        f"(SELECT row_no, {v} AS v FROM cleaned) JOIN (SELECT {v} AS v, count(*) AS n FROM cleaned GROUP BY 1) c USING (v)"
    )


COLLAPSE_RARE_HOUSE_TYPE_SQL = _collapse("house_type", "house_type_group", 8, 0.01,
                                         "Прочее / редкий тип", False)
COLLAPSE_RARE_BATHROOM_SQL = _collapse("bathroom", "bathroom_group", 10, 0.015, "Прочее", True)

KEEP_TOP_CATEGORIES_SQL = over_cleaned(
    "SELECT row_no, district, district_rows, district_rank FROM cleaned JOIN ("
    "SELECT district, count(*) AS district_rows, CAST(row_number() OVER (ORDER BY count(*) DESC, "
    "district COLLATE \"binary\") AS INTEGER) AS district_rank FROM cleaned WHERE district IS NOT NULL "
    "GROUP BY district QUALIFY district_rank <= 8) USING (district)"
)
Q1_DISTRICT_PRICES_SQL = over_cleaned(
    "SELECT district, round_even(avg(price_per_m2), 0) AS avg_price_per_m2, "
    "round_even(median(price_per_m2), 0) AS median_price_per_m2, count(price_per_m2) AS listings, "
    "CAST(row_number() OVER (ORDER BY avg(price_per_m2) DESC, district COLLATE \"binary\") AS INTEGER) AS position "
    "FROM cleaned WHERE district IS NOT NULL GROUP BY district"
)
Q2_ROOM_PRICES_SQL = over_cleaned(
    "SELECT rooms, round_even(avg(price_per_m2), 0) AS avg_price_per_m2, count(price_per_m2) AS listings "
    "FROM cleaned WHERE rooms IS NOT NULL GROUP BY rooms"
)
Q2_ROOMS_PEARSON_SQL = over_cleaned(
    "SELECT CASE WHEN regr_count(price_per_m2, rooms) >= 2 AND regr_sxx(price_per_m2, rooms) > 0 "
    "AND regr_syy(price_per_m2, rooms) > 0 THEN round_even(regr_sxy(price_per_m2, rooms) / "
    "sqrt(regr_sxx(price_per_m2, rooms) * regr_syy(price_per_m2, rooms)), 4) END AS pearson, "
    "CAST(count_if(rooms IS NOT NULL AND price_per_m2 IS NOT NULL) AS BIGINT) AS pairs FROM cleaned"
)
Q2_ROOMS_SPEARMAN_SQL = over_cleaned(
    "SELECT CASE WHEN count(*) >= 2 AND var_pop(rx) > 0 AND var_pop(ry) > 0 "
    "THEN round_even(corr(rx, ry), 4) END AS spearman, CAST(count(*) AS BIGINT) AS pairs FROM ("
    "SELECT rank() OVER (ORDER BY rooms) + (count(*) OVER (PARTITION BY rooms) - 1) / 2.0 AS rx, "
    "rank() OVER (ORDER BY price_per_m2) + (count(*) OVER (PARTITION BY price_per_m2) - 1) / 2.0 AS ry "
    "FROM cleaned WHERE rooms IS NOT NULL AND price_per_m2 IS NOT NULL)"
)
Q3_FLOOR_LEVEL_PRICES_SQL = over_cleaned(
    f"SELECT {_FLOOR_LEVEL} AS floor_level, round_even(avg(price_kzt), 0) AS avg_price_kzt, "
    "round_even(median(price_kzt), 0) AS median_price_kzt, count(price_kzt) AS listings "
    "FROM cleaned WHERE current_floor IS NOT NULL GROUP BY 1"
)
Q4_BUILDING_TYPE_PRICES_SQL = over_cleaned(
    f"SELECT {_BUILDING_TYPE} AS building_type, round_even(avg(price_kzt), 0) AS price_kzt_mean, "
    "round_even(median(price_kzt), 0) AS price_kzt_median, count(price_kzt) AS price_kzt_count, "
    "round_even(avg(price_per_m2), 0) AS price_per_m2_mean, round_even(median(price_per_m2), 0) "
    "AS price_per_m2_median, count(price_per_m2) AS price_per_m2_count FROM cleaned "
    "WHERE total_floors IS NOT NULL GROUP BY 1"
)
Q5_TOP_MICRODISTRICTS_SQL = over_cleaned(
    f"SELECT CAST(row_number() OVER (ORDER BY a DESC, microdistrict COLLATE \"binary\") AS INTEGER) AS position, "
    "microdistrict, round_even(a, 0) AS avg_price_per_m2, listings FROM ("
    f"SELECT {_MICRO} AS microdistrict, avg(price_per_m2) AS a, count(price_per_m2) AS listings "
    "FROM cleaned GROUP BY 1 HAVING count(price_per_m2) >= 3) QUALIFY position <= 10"
)
Q6_BUILD_YEAR_PRICES_SQL = over_cleaned(
    "SELECT build_year, round_even(median(price_per_m2), 0) AS median_price_per_m2, "
    "round_even(avg(price_per_m2), 0) AS avg_price_per_m2, count(price_per_m2) AS listings "
    "FROM cleaned WHERE build_year IS NOT NULL GROUP BY build_year HAVING count(price_per_m2) >= 3"
)


def _top_complexes(order: str, cols: str) -> str:
    return over_cleaned(
        f"SELECT CAST(row_number() OVER (ORDER BY {order}) AS INTEGER) AS position, {cols} FROM ("
        "SELECT residential_complex, count(listing_id) AS n, median(price_per_m2) AS m FROM cleaned "
        "WHERE residential_complex IS NOT NULL GROUP BY 1 HAVING count(listing_id) >= 5) "
        "QUALIFY position <= 15"
    )


TOP_COMPLEXES_BY_PRICE_SQL = _top_complexes(
    "m DESC, residential_complex COLLATE \"binary\"", "residential_complex, m AS median_m2, n"
)
TOP_COMPLEXES_BY_VOLUME_SQL = _top_complexes(
    "n DESC, residential_complex COLLATE \"binary\"", "residential_complex, n, m AS med"
)
SEGMENT_MEANS_SQL = over_cleaned(
    "SELECT d.s AS market_segment, coalesce(g.mp, 0.0) AS mean_price, coalesce(g.mm, 0.0) AS mean_price_per_m2, "
    "CAST(coalesce(g.n, 0) AS BIGINT) AS listings FROM (VALUES ('Новостройка'), ('Вторичка')) d(s) LEFT JOIN ("
    "SELECT CASE WHEN is_newbuild THEN 'Новостройка' ELSE 'Вторичка' END AS s, avg(price_kzt) AS mp, "
    "avg(price_per_m2) AS mm, count(*) AS n FROM cleaned GROUP BY 1) g USING (s)"
)
SEGMENT_PREMIUM_SQL = over_cleaned(
    "SELECT nm AS new_median, sm AS secondary_median, CASE WHEN sm > 0 THEN (nm - sm) / sm * 100.0 END "
    "AS premium_pct, 100.0 * nn / n AS new_share_pct, 100.0 * ns / n AS secondary_share_pct FROM ("
    "SELECT median(price_per_m2) FILTER (WHERE is_newbuild) AS nm, "
    "median(price_per_m2) FILTER (WHERE NOT is_newbuild) AS sm, count_if(is_newbuild) AS nn, "
    "count_if(NOT is_newbuild) AS ns, count(*) AS n FROM cleaned) WHERE nn > 0 AND ns > 0"
)
CATEGORY_SHARES_SQL = over_cleaned(
    "SELECT value, listings, 100.0 * listings / sum(listings) OVER () AS share_pct, "
    "CAST(row_number() OVER (ORDER BY listings DESC, value COLLATE \"binary\") AS INTEGER) AS position FROM ("
    "SELECT CASE WHEN is_newbuild THEN 'Новостройка' ELSE 'Вторичка' END AS value, count(*) AS listings "
    "FROM cleaned GROUP BY 1)"
)
CROSSTAB_DISTRICT_SEGMENT_SQL = over_cleaned(
    "SELECT district, CAST(count_if(is_newbuild) AS BIGINT) AS new_builds, "
    "CAST(count_if(NOT is_newbuild) AS BIGINT) AS secondary FROM cleaned WHERE district IN ("
    "SELECT district FROM cleaned WHERE district IS NOT NULL GROUP BY district "
    "ORDER BY count(*) DESC, district COLLATE \"binary\" LIMIT 8) GROUP BY district"
)
PIVOT_MEDIAN_PRICE_SQL = over_cleaned(
    "SELECT district, rooms, median(price_per_m2) AS median_price_per_m2 FROM cleaned "
    "WHERE rooms IS NOT NULL AND district IS NOT NULL GROUP BY district, rooms"
)
HIERARCHY_COUNTS_SQL = over_cleaned(
    f"WITH b AS (SELECT district, CASE WHEN is_newbuild THEN 'Новостройка' ELSE 'Вторичка' END AS market_segment, "
    f"{_ROOMS_CAT} AS rooms_cat FROM cleaned WHERE district IS NOT NULL AND rooms IS NOT NULL) "
    "SELECT 1 AS level, district, NULL::VARCHAR AS market_segment, NULL::VARCHAR AS rooms_cat, count(*) AS listings FROM b GROUP BY 2 "
    "UNION ALL SELECT 2, district, market_segment, NULL, count(*) FROM b GROUP BY 2, 3 "
    "UNION ALL SELECT 3, district, market_segment, rooms_cat, count(*) FROM b GROUP BY 2, 3, 4"
)
CATEGORY_PATHS_SQL = over_cleaned(
    "SELECT district, CASE WHEN is_newbuild THEN 'Новостройка' ELSE 'Вторичка' END AS market_segment, "
    "CAST(least(greatest(rooms, 0), 5) AS VARCHAR) || ' к.' AS rooms_class, "
    "CASE WHEN total_floors <= 5 THEN '≤5 эт. (хрущёвка)' WHEN total_floors <= 11 THEN '6–11 эт.' "
    "WHEN total_floors >= 12 THEN '≥12 эт. (высотка)' ELSE 'неизвестно' END AS building_class, "
    "count(*) AS listings, avg(price_per_m2) AS avg_price_per_m2 FROM cleaned WHERE rooms IS NOT NULL "
    "GROUP BY 1, 2, 3, 4"
)
HISTOGRAM_BUILD_YEAR_SQL = over_cleaned(
    "WITH s AS (SELECT CASE WHEN is_newbuild THEN 'Новостройка' ELSE 'Вторичка' END AS market_segment, build_year "
    "FROM cleaned WHERE build_year IS NOT NULL), "
    "y AS (SELECT unnest(range(min(build_year), max(build_year) + 1)) AS build_year FROM s), "
    "n AS (SELECT market_segment, count(*) AS total FROM s GROUP BY 1), "
    "c AS (SELECT market_segment, build_year, count(*) AS k FROM s GROUP BY 1, 2) "
    "SELECT n.market_segment, CAST(y.build_year AS INTEGER) AS build_year, CAST(coalesce(c.k, 0) AS BIGINT) AS listings, "
    "coalesce(c.k, 0) / n.total AS density FROM y CROSS JOIN n LEFT JOIN c "
    "ON c.market_segment = n.market_segment AND c.build_year = y.build_year"
)
_NUMERIC = ("price_kzt", "price_per_m2", "area_m2", "rooms", "current_floor", "total_floors",
            "build_year", "ceiling_height")


def _corr_sql(x: str, y: str) -> str:
    return (
        f"CASE WHEN regr_count({y}, {x}) >= 2 AND regr_sxx({y}, {x}) > 0 AND regr_syy({y}, {x}) > 0 "
        f"THEN regr_sxy({y}, {x}) / sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})) END"
    )


CORRELATION_PAIRWISE_SQL = over_cleaned(" UNION ALL ".join(
    f"SELECT '{a}' AS x, '{b}' AS y, round_even({_corr_sql(a + '::DOUBLE', b + '::DOUBLE')}, 3) AS r FROM cleaned"
    for a in _NUMERIC for b in _NUMERIC
))
DESCRIBE_NUMERIC_SQL = over_cleaned(" UNION ALL ".join(
    f"SELECT '{c}' AS stat_column, count({c}) AS count, round_even(avg({c}::DOUBLE), 2) AS mean, "
    f"round_even(stddev_samp({c}::DOUBLE), 2) AS std, round_even(min({c})::DOUBLE, 2) AS min, "
    f"round_even(quantile_cont({c}::DOUBLE, 0.25), 2) AS p25, round_even(quantile_cont({c}::DOUBLE, 0.5), 2) AS p50, "
    f"round_even(quantile_cont({c}::DOUBLE, 0.75), 2) AS p75, round_even(max({c})::DOUBLE, 2) AS max FROM cleaned"
    for c in _NUMERIC
))


# ------------------------------------------------------------- derived answers
_LISTWISE = ("price_kzt", "price_per_m2", "area_m2", "rooms", "current_floor", "total_floors")
CORRELATION_LISTWISE_SQL = over_cleaned(
    "WITH c AS (SELECT * FROM cleaned WHERE " + " AND ".join(f"{v} IS NOT NULL" for v in _LISTWISE)
    + ") " + " UNION ALL ".join(
        f"SELECT '{a}' AS x, '{b}' AS y, round_even({_corr_sql(a + '::DOUBLE', b + '::DOUBLE')}, 2) AS r FROM c"
        for a in _LISTWISE for b in _LISTWISE
    )
)

_GUARDED = _NUMERIC + ("floor_ratio",)
CORRELATION_GUARDED_SQL = over_cleaned(
    "WITH f AS (SELECT *, CASE WHEN current_floor IS NOT NULL AND total_floors IS NOT NULL "
    "AND total_floors > 0 THEN current_floor::DOUBLE / total_floors END AS floor_ratio FROM cleaned), "
    "c AS (SELECT " + ", ".join(f"{v}::DOUBLE AS {v}" for v in _GUARDED) + " FROM f WHERE "
    + " AND ".join(f"{v} IS NOT NULL" for v in _GUARDED) + "), "
    "s AS (SELECT count(*) AS n, " + ", ".join(
        f"coalesce(stddev_samp({v}) > 1e-12, false) AS k_{v}" for v in _GUARDED) + " FROM c), "
    "g AS (SELECT *, " + " + ".join(f"k_{v}::INTEGER" for v in _GUARDED) + " AS kept FROM s) "
    + " UNION ALL ".join(
        f"SELECT '{a}' AS x, '{b}' AS y, (SELECT CASE WHEN isfinite(corr({a}, {b})) THEN corr({a}, {b}) "
        f"ELSE 0.0 END FROM c) AS r FROM g WHERE n >= 30 AND kept >= 2 AND k_{a} AND k_{b}"
        for a in _GUARDED for b in _GUARDED
    )
)

MARKET_SUMMARY_SQL = over_cleaned(
    "SELECT count(*) AS total_listings, count_if(is_newbuild) AS new_builds, "
    "count(*) - count_if(is_newbuild) AS secondary, "
    "list_sort(list_distinct(list(district))) AS districts, "
    "CAST(count(DISTINCT district) AS INTEGER) AS district_count, "
    "avg(price_kzt::DOUBLE) AS mean_price, quantile_cont(price_kzt::DOUBLE, 0.5) AS median_price, "
    "avg(price_per_m2) AS mean_price_per_m2, quantile_cont(price_per_m2, 0.5) AS median_price_per_m2, "
    "avg(area_m2) AS mean_area, quantile_cont(area_m2, 0.5) AS median_area, "
    "min(price_kzt) AS min_price, max(price_kzt) AS max_price, "
    "min(price_per_m2) AS min_price_per_m2, max(price_per_m2) AS max_price_per_m2, "
    "min(build_year) AS min_build_year, max(build_year) AS max_build_year FROM cleaned"
)

CROSSTAB_ROOM_MIX_SQL = over_cleaned(
    "WITH top AS (SELECT district FROM cleaned WHERE district IS NOT NULL GROUP BY district "
    "ORDER BY count(*) DESC, district COLLATE \"binary\" LIMIT 6), "
    "t AS (SELECT district, CASE WHEN is_newbuild THEN 'Новостройка' ELSE 'Вторичка' END AS market_segment, "
    f"{_ROOMS_LABEL} AS rooms_label FROM cleaned WHERE district IN (SELECT district FROM top)), "
    "pairs AS (SELECT DISTINCT district, market_segment FROM t), "
    "labels AS (SELECT DISTINCT rooms_label FROM t WHERE rooms_label IS NOT NULL), "
    "n AS (SELECT district, market_segment, rooms_label, count(*) AS k FROM t "
    "WHERE rooms_label IS NOT NULL GROUP BY 1, 2, 3) "
    "SELECT p.district, p.market_segment, l.rooms_label, CAST(coalesce(n.k, 0) AS BIGINT) AS listings "
    "FROM pairs p JOIN labels l ON true LEFT JOIN n ON n.district = p.district "
    "AND n.market_segment = p.market_segment AND n.rooms_label = l.rooms_label"
)

FILTER_BUILD_YEAR_WINDOW_SQL = over_cleaned(
    "SELECT row_no, build_year FROM cleaned WHERE build_year BETWEEN 2025 AND 2026"
)

DISTRICT_RANK_SQL = (
    f"WITH q1 AS ({Q1_DISTRICT_PRICES_SQL}), "
    "kw(keyword, o) AS (VALUES ('Алмалинский', 0), ('Медеуский', 1), ('Бостандыкский', 2)) "
    "SELECT keyword, arg_min(district, position) AS district, min(position) AS position, "
    "(SELECT CAST(count(*) AS INTEGER) FROM q1) AS district_count "
    "FROM kw JOIN q1 ON contains(q1.district, kw.keyword) GROUP BY keyword"
)

EXTREME_COHORTS_SQL = (
    f"WITH q6 AS ({Q6_BUILD_YEAR_PRICES_SQL}) "
    "SELECT (SELECT build_year FROM q6 ORDER BY median_price_per_m2, build_year LIMIT 1) AS low_year, "
    "(SELECT min(median_price_per_m2) FROM q6) AS low_median, "
    "(SELECT build_year FROM q6 ORDER BY median_price_per_m2 DESC, build_year LIMIT 1) AS high_year, "
    "(SELECT max(median_price_per_m2) FROM q6) AS high_median "
    "WHERE (SELECT count(*) FROM q6) >= 2"
)

DISTRICT_PRICE_GAP_SQL = (
    f"WITH q1 AS ({Q1_DISTRICT_PRICES_SQL}), "
    "v AS (SELECT 'report' AS variant, district, avg_price_per_m2, position FROM q1 UNION ALL "
    "SELECT 'findings', district, avg_price_per_m2, position FROM q1 WHERE district <> 'Прочее' "
    "OR (SELECT count(*) FROM q1 WHERE district <> 'Прочее') < 2), "
    "e AS (SELECT variant, count(*) AS k, arg_min(district, position) AS dearest, "
    "arg_min(avg_price_per_m2, position) AS dearest_avg, arg_max(district, position) AS cheapest, "
    "arg_max(avg_price_per_m2, position) AS cheapest_avg FROM v GROUP BY variant) "
    "SELECT variant, dearest, dearest_avg, cheapest, cheapest_avg, CASE WHEN cheapest_avg <> 0 "
    "THEN (dearest_avg - cheapest_avg) / cheapest_avg * 100.0 END AS gap_pct FROM e WHERE k >= 2"
)

BUILDING_TYPE_PREMIUM_SQL = (
    f"WITH q4 AS ({Q4_BUILDING_TYPE_PRICES_SQL}), "
    "s AS (SELECT max(price_per_m2_mean) FILTER (WHERE building_type = 'Khrushchevka (≤5 floors)') AS lo, "
    "max(price_per_m2_mean) FILTER (WHERE building_type = 'Modern High-rise (12+ floors)') AS hi, "
    "count_if(building_type = 'Khrushchevka (≤5 floors)') AS nl, "
    "count_if(building_type = 'Modern High-rise (12+ floors)') AS nh FROM q4) "
    "SELECT lo AS low_rise_avg, hi AS high_rise_avg, CASE WHEN lo <> 0 THEN (hi - lo) / lo * 100.0 END "
    "AS premium_pct FROM s WHERE nl > 0 AND nh > 0"
)


def _effect_sql(r: str, t: float) -> str:
    return f"CASE WHEN {r} < -{t} THEN 'cheaper' WHEN {r} > {t} THEN 'dearer' ELSE 'none' END"


CORRELATION_VERDICT_SQL = (
    f"WITH q2 AS ({Q2_ROOMS_PEARSON_SQL}) SELECT pearson, "
    "CASE WHEN abs(pearson) < 0.3 THEN 'weak' WHEN abs(pearson) < 0.6 THEN 'moderate' ELSE 'strong' END "
    "AS strength, CASE WHEN pearson < 0 THEN 'negative' ELSE 'positive' END AS direction, "
    f"{_effect_sql('pearson', 0.1)} AS report_effect, {_effect_sql('pearson', 0.15)} AS findings_effect "
    "FROM q2 WHERE pearson IS NOT NULL"
)


# ------------------------------------------------------ text rules and layouts
def newbuild_rules_sql(description: str, title: str) -> str:
    """New-build status from text: old houses, then developers' words, then the latest year."""
    text, space = f"lower(coalesce({description}, ''))", f"[{_WS}]"
    latest = f"coalesce(list_max(regexp_extract_all({text}, '(20[0-9][0-9]){space}*г\\.п', 1)), '0')::INTEGER"
    old_house = f"панельный дом,{space}*19[0-8]|кирпичный дом,{space}*19[0-6]"
    complex_named = f"жил\\. комплекс|(^|[^\\pL\\pN_])жк{space}|жк «"
    return (
        f"(NOT regexp_matches({text}, '({old_house})[0-9]') AND ("
        f"regexp_matches(concat_ws(' ', {text}, lower({title})), 'от застройщика|новостро') "
        f"OR {latest} >= CASE WHEN regexp_matches({text}, '{complex_named}') THEN 2015 "
        f"WHEN contains({text}, 'панельный дом, 19') THEN 9999 ELSE 2016 END))"
    )


INFER_NEWBUILD_FROM_TEXT_SQL = (
    f"SELECT row_no, {newbuild_rules_sql('description_snippet', 'title')} AS is_newbuild FROM legacy_rows"
)
LABEL_LEGACY_LISTINGS_SQL = (
    f"SELECT 'listing' AS source, row_no, {flag_sql('is_newbuild')} AS is_newbuild, false AS by_rules "
    f"FROM listing_rows UNION ALL SELECT 'legacy', row_no, "
    f"{newbuild_rules_sql('description_snippet', 'title')}, true FROM legacy_rows"
)
NEWBUILD_RULE_AGREEMENT_SQL = (
    "SELECT official, predicted, count(*) AS listings, 100.0 * count(*) / sum(count(*)) OVER () AS share_pct "
    f"FROM (SELECT {flag_sql('is_newbuild')} AS official, "
    f"{newbuild_rules_sql('description_snippet', 'title')} AS predicted FROM listing_rows) GROUP BY 1, 2"
)
CLEAN_LEGACY_LISTINGS_SQL = (
    "SELECT row_no, listing_url, is_newbuild, price_kzt, area_m2, rooms, district, address, "
    "current_floor, total_floors, price_per_m2 FROM ("
    + cleaned_sql("legacy_rows", legacy=True,
                  newbuild=newbuild_rules_sql("description_snippet", "title")) + ")"
)

_FACTS = ("build_year", "residential_complex", "house_type", "ceiling_height", "bathroom", "developer")
CONFORM_SCHEMA_SQL = (
    "SELECT 'listing' AS source, row_no, listing_id, is_newbuild, title, price_kzt, listing_url, "
    "detail_fetched, build_year FROM listing_rows UNION ALL "
    "SELECT 'legacy', row_no, NULL, 'False', title, price_kzt, listing_url, 'False', NULL FROM legacy_rows"
)


# ------------------------------------------------------------------ title text
def _title_sql() -> str:
    t = "lower(title)"
    ws = f"[{_WS}]*"
    rooms = f"TRY_CAST(nullif(regexp_extract({t}, '([0-9]+)-комнатная', 1), '') AS INTEGER)"
    area = f"nullif(regexp_extract(title, '([0-9]+([.,][0-9]+)?){ws}м²', 1), '')"
    pair = f"'([0-9]+){ws}/{ws}([0-9]+){ws}этаж'"
    single = f"'([0-9]+){ws}этаж'"
    return (
        f"SELECT row_no, CASE WHEN {rooms} IS NOT NULL THEN {rooms} "
        f"WHEN contains({t}, 'студия') THEN 0 END AS rooms, "
        f"CAST(replace({area}, ',', '.') AS DOUBLE) AS area_m2, "
        f"CASE WHEN regexp_matches({t}, {pair}) THEN regexp_extract({t}, {pair}, 1) || ' из ' || "
        f"regexp_extract({t}, {pair}, 2) WHEN regexp_matches({t}, {single}) "
        f"THEN regexp_extract({t}, {single}, 1) END AS floor_info FROM listing_rows"
    )


PARSE_TITLE_SQL = _title_sql()


# ------------------------------------------------------------ histograms, views
def _histogram_sql(bins: int, group: str | None) -> str:
    """Equal-width bins over each group's own range, empty bins included."""
    g = f"{group}, " if group else ""
    on = f"USING ({group})" if group else "ON true"
    seg = "CASE WHEN is_newbuild THEN 'Новостройка' ELSE 'Вторичка' END"
    src = f"SELECT {seg + ' AS ' + group + ', ' if group else ''}price_per_m2::DOUBLE AS x FROM cleaned"
    return over_cleaned(
        f"WITH v AS ({src} WHERE price_per_m2 IS NOT NULL), "
        f"r AS (SELECT {g}CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo, "
        "CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi, count(*) AS n, "
        "quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.75) AS p75, avg(x) AS mean, "
        f"quantile_cont(x, 0.5) AS median FROM v {'GROUP BY ' + group if group else ''}), "
        f"w AS (SELECT *, (hi - lo) / {bins} AS w FROM r WHERE n > 0), "
        f"b0 AS (SELECT {g}x, lo, w, floor((x - lo) / w) AS b FROM v JOIN w {on}), "
        f"b1 AS (SELECT {g}CAST(least(greatest(CASE WHEN x < lo + b * w THEN b - 1 "
        f"WHEN x >= lo + (b + 1) * w THEN b + 1 ELSE b END, 0), {bins - 1}) AS INTEGER) AS bin FROM b0), "
        f"c AS (SELECT {g}bin, count(*) AS k FROM b1 GROUP BY {g}bin), "
        f"grid AS (SELECT w.*, CAST(unnest(range(0, {bins})) AS INTEGER) AS bin FROM w) "
        f"SELECT {'grid.' + group + ', ' if group else ''}grid.bin, lo + grid.bin * w AS left_edge, "
        "lo + (grid.bin + 1) * w AS right_edge, CAST(coalesce(c.k, 0) AS BIGINT) AS listings, "
        + ("coalesce(c.k, 0) / (n * w) AS density " if group else
           "lo + grid.bin * w BETWEEN p25 AND p75 AS in_iqr, mean, median ")
        + f"FROM grid LEFT JOIN c ON c.bin = grid.bin {'AND c.' + group + ' = grid.' + group if group else ''}"
    )


HISTOGRAM_IQR_SQL = _histogram_sql(60, None)
HISTOGRAM_DENSITY_BY_SEGMENT_SQL = _histogram_sql(45, "market_segment")

_SEGMENT = "CASE WHEN is_newbuild THEN 'Новостройка' ELSE 'Вторичка' END"
SCATTER_POINTS_SQL = over_cleaned(
    "SELECT 'area_price_rooms' AS view, row_no, area_m2::DOUBLE AS x, price_kzt::DOUBLE AS y, "
    "CAST(rooms AS VARCHAR) || '-комн.' AS series, district, address FROM cleaned "
    "WHERE area_m2 IS NOT NULL AND price_kzt IS NOT NULL AND rooms IS NOT NULL UNION ALL "
    f"SELECT 'area_price_segment', row_no, area_m2, price_kzt, {_SEGMENT}, district, address FROM cleaned "
    "WHERE area_m2 IS NOT NULL AND price_kzt IS NOT NULL UNION ALL "
    f"SELECT 'height_m2_segment', row_no, ceiling_height, price_per_m2, {_SEGMENT}, district, address "
    "FROM cleaned WHERE ceiling_height IS NOT NULL AND price_per_m2 IS NOT NULL"
)

DEDUP_DETAIL_ATTEMPTS_STREAM_SQL = (
    "SELECT DISTINCT attempt_id, listing_url, attempt_no, fetched_at, http_status, error FROM detail_attempts"
)

COMPARABLE_LISTINGS_SQL = over_cleaned("""
WITH pairs AS (
  SELECT a.row_no, b.row_no AS comparable_row_no, round(abs(a.area_m2 - b.area_m2), 2) AS area_gap,
    abs(a.build_year - b.build_year) AS years, a.price_per_m2 / nullif(b.price_per_m2, 0) AS price_ratio
  FROM cleaned a JOIN cleaned b ON a.district IS NOT DISTINCT FROM b.district AND a.rooms IS NOT DISTINCT FROM b.rooms
    AND a.is_newbuild IS NOT DISTINCT FROM b.is_newbuild AND a.row_no <> b.row_no)
SELECT row_no, CAST(row_number() OVER w AS INTEGER) AS position, comparable_row_no, area_gap, price_ratio FROM pairs
WINDOW w AS (PARTITION BY row_no ORDER BY area_gap, years NULLS LAST, comparable_row_no)
QUALIFY row_number() OVER w <= 5
""")
