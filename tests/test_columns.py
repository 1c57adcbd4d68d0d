"""Column expressions on hand-made values, odd ones included."""

from pyspark.sql import functions as F

from reachplan.functions import columns as C


def _one(spark, expr, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_district(spark):
    values = [
        "臺南市東區中正路1號", "台南市東區園區路5號", "臺南市　東區民生路8號", "高雄市南區",
        "東區中正路1號", None, "", "  臺南市北區\n長榮路  ", "臺南市區", "臺南市東區" + "備註" * 600 + "區",
    ]
    got = _one(spark, C.district_of, values)
    assert got[:8] == ["東區", "東區園區", "　東區", None, None, None, None, "北區"]
    assert got[8] is None
    assert got[9].startswith("東區備註") and got[9].endswith("區")


def test_exam_year(spark):
    got = _one(spark, C.exam_year, ["1120305", "112/03/05", "112.03.05", "未填", "", None, "99"])
    assert got == [112, 112, 112, None, None, None, 99]


def test_call_year(spark):
    values = ["1110105", "1110105093012", "110", "112/01/05", "1.10E+11", None, "", " ", "99", "abc", "1e400"]
    assert _one(spark, C.call_year, values) == [111, 111, 110, 112, None, None, None, None, None, None, None]


def test_call_state(spark):
    values = [None, "", "  ", "5.0", " 7", "x", "-", "未接", "0", "13", "NaN", "Infinity", "5d", "-2.7"]
    assert _one(spark, C.call_state, values) == [-1, -1, -1, 5, 7, None, None, None, 0, 13, None, None, None, -2]


def test_invite_item(spark):
    values = ["3", "4", "3,4", "13", "2,3", "1,4", "1", "2", "1,2", "", None]
    assert _one(spark, C.invite_item, values) == [3, 4, 3, 3, 3, 4, None, None, None, None, None]


def test_threshold_rounds_down(spark):
    spans = [-3, -2, -1, 0, 1, 2, 3, 9, 10, 12, None]
    got = _one(spark, C.regularity_threshold, spans, "int")
    assert got == [-2, -2, -1, -1, 0, 0, 1, 4, 4, 5, None]


def test_code_point_score(spark):
    keys = ["P00000001937", "p1 ", "臺a", None]
    got = _one(spark, C.code_point_score, keys)
    expected = [sum(map(ord, k)) % 1000 / 1000 for k in keys[:3]] + [None]
    assert got == expected
