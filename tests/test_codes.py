from varzea import schema
from varzea.functions import decode, override_by_text, remap_values
from varzea.functions.names import fold_text


def test_decode_is_exact_and_case_sensitive(spark):
    df = spark.createDataFrame([("gol",), ("GOL",), (" gol",), ("xxx",), (None,), ("tec",)], "p string")
    got = [r.x for r in df.select(decode("p", schema.POSITION_BY_ABBREV).alias("x")).collect()]
    assert got == ["Goleiro", None, None, None, None, "Tecnico"]


def test_roster_codes(spark):
    df = spark.createDataFrame([("1",), ("4.0",), ("7",), (None,), ("6",)], "p string")
    got = [r.x for r in df.select(decode("p", schema.POSITION_BY_CODE).alias("x")).collect()]
    assert got == ["Goleiro", None, None, None, "Tecnico"]


def test_override_compares_raw_text(spark):
    df = spark.createDataFrame([("293", "A"), ("0293", "B"), ("354", "C"), (None, "D")], "id string, n string")
    got = [r.x for r in df.select(override_by_text("id", "n", schema.CLUB_NAME_OVERRIDES).alias("x")).collect()]
    assert got == ["Atlhetico-PR", "B", "Ceará", "D"]


def test_remap_passes_other_values(spark):
    df = spark.createDataFrame([(206,), (215,), (None,), (1,)], "i int")
    got = [r.x for r in df.select(remap_values("i", schema.CURATED_CLUB_IDS).alias("x")).collect()]
    assert got == [288, 317, None, 1]


def test_fold_text():
    # Made-up nicknames for the test.
    assert fold_text("Zé  Roberto ") == "ze roberto"
    assert fold_text("ZÉ ROBERTO") == "ze roberto"
    assert fold_text("ﬁlho") == "filho"
    assert fold_text(None) is None


def test_fold_decomposed_accents():
    # Made-up nickname written with a combining accent.
    assert fold_text("José") == fold_text("José") == "jose"
