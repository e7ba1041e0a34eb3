"""Expected listing prices against a dense least-squares fit of the same model."""

import numpy as np
import pandas as pd

from flatlens.operators import features as FE
from flatlens.operators.valuation import expected_prices
from flatlens.plans.cleaning import cleaned_listings


def test_expected_prices_equal_a_dense_fit(spark, sf001):
    listings = cleaned_listings(spark, sf001)
    categories = ["district", "is_newbuild", "rooms_cat", "floor_level", "building_type", "era", "house_type_group"]
    rows = FE.collapse_rare_house_type(listings).withColumns({
        "rooms_cat": FE.rooms_cat(), "floor_level": FE.floor_level(),
        "building_type": FE.building_type(), "era": FE.build_year_bucket()})
    own = rows.select("row_no", "price_kzt", "area_m2", *categories).toPandas().sort_values("row_no")
    dummies = pd.get_dummies(own[categories].astype(object).where(own[categories].notna(), "none").astype(str))
    design = np.column_stack([np.ones(len(own)), np.log(own.area_m2), dummies.to_numpy(float)])
    fitted = design @ np.linalg.lstsq(design, np.log(own.price_kzt), rcond=None)[0]
    got = expected_prices(listings).select("row_no", "expected_price", "price_ratio").toPandas().sort_values("row_no")
    assert list(got.row_no) == list(own.row_no)
    np.testing.assert_allclose(got.expected_price, np.exp(fitted), rtol=1e-8)
    assert abs(np.log(got.price_ratio).sum()) < 1e-6


def test_no_listings(spark, sf001):
    assert expected_prices(cleaned_listings(spark, sf001).where("row_no < 0")).count() == 0
