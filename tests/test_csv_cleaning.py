"""From CSV exports of both layouts to one lasting cleaned table (all listings are made up)."""

import os

from flatlens.plans.cleaning import clean_csv_exports

NEW = ("Listing_ID,Is_Newbuild,Price_KZT,Area_M2,Rooms,Address,Listing_URL\n"
       "7,True,30000000,50.0,2,\"Mira, 1\",u/7\n8,False,30000000,60,NA,\"Mira, 2\",u/8\n")
OLD = "area_m2,,price_kzt,title,listing_url,address\n50,,30000000,again,u/7,x\n41.5,-,30000000,t,u/9,\n,,1,no area,u/10,y\n"


def _files(folder):
    return {os.path.join(d, n): os.stat(os.path.join(d, n)).st_mtime_ns for d, _, names in os.walk(folder) for n in names}


def test_exports_become_one_lasting_table(spark, tmp_path):
    exports, out = tmp_path / "exports", tmp_path / "cleaned"
    exports.mkdir()
    (exports / "a.csv").write_text(NEW)
    (exports / "b.csv").write_text(OLD)

    def cleaned():
        rows = clean_csv_exports(spark, str(exports), str(out)).collect()
        return sorted((r.row_no, r.listing_id, r.is_newbuild, r.price_kzt, r.area_m2, r.rooms) for r in rows)

    expected = [(0, "7", True, 30_000_000, 50.0, 2), (1, "8", False, 30_000_000, 60.0, 2),
                (3, None, False, 30_000_000, 41.5, 2)]
    assert cleaned() == expected
    written = _files(out)
    assert cleaned() == expected and _files(out) == written
    (exports / "c.csv").write_text("price_kzt,area_m2,listing_id,listing_url\n30000000,70,11,u/11\n")
    assert cleaned() == [*expected, (5, "11", False, 30_000_000, 70.0, 2)]
