from pyspark.sql import functions as F

from shortfall.functions import text as T


def values(spark, fn, inputs):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(inputs)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


def test_catalog_text_blank_and_unicode_space(spark):
    assert values(spark, T.catalog_text, ["\t　", " a；b，c  d ", None, "x　　y"]) == [
        None, "A;B,C D", None, "X Y"]


def test_catalog_text_idempotent_and_case_blind(spark):
    once = values(spark, T.catalog_text, [" Para  cetamol\t500 mg ", "PARA CETAMOL 500 MG"])
    twice = values(spark, T.catalog_text, once)
    assert once == twice
    assert once[0] == once[1]


def test_strength_rules(spark):
    got = values(spark, T.strength_text, [" x 1 mg / ml", "x 0.05 mg", "1,000IU", "5 MG /5ML", "0500  MG/ML", "2．5 g"])
    # A slash followed by a digit keeps its spaces: the rule needs a letter after it.
    assert got == ["X 1MG/ML", "X 0.5MG", "1,0IU", "5MG /5ML", "500MG/ML", "2.5G"]


def test_strength_decimal_safe_option(spark):
    assert values(spark, T.strength_text_decimal_safe, ["x 0.05 mg", "0500 mg"]) == ["X 0.05MG", "500MG"]


def test_license_key(spark):
    assert values(spark, T.license_key, ["衛署藥製字第01048352號", "1234", None, "ab12345cd6"]) == [
        "48352", None, None, "23456"]


def test_url_lic_id(spark):
    urls = [
        "https://x.example/Detail?licId=01048352",
        "https://x.example/Detail?licid=01048352",
        "https://x.example/Detail?a=1&licId=&licId=02000011&b=2",
        "https://x.example/Detail?licId=%30%31234567#frag",
        "https://x.example/Detail",
        None,
    ]
    assert values(spark, T.url_lic_id, urls) == ["01048352", None, "02000011", "01234567", None, None]


def test_license_key_list(spark):
    got = values(spark, T.license_key_list, ["衛署藥製字第006316號、衛署藥製字第023151號", "第000001號，第000002號",
                                             "詳如附件", None, "a 012345;b 067890", "x 12345\ny 12345"])
    # The full-width comma does not separate, so that line yields one key from all its digits.
    assert got == [["06316", "23151"], ["00002"], [], [], ["12345", "67890"], ["12345", "12345"]]


def test_match_name_and_severity(spark):
    assert values(spark, T.match_name, [' "永"光 錠 ', "〝盛〞 和", "  "]) == ["永光錠", "〝盛〞和", None]
    assert values(spark, T.severity_flag, [" 1 ", "第一級", "第二級", None, "", "3"]) == [True, True, False, False, False, False]


def test_is_domestic(spark):
    assert values(spark, T.is_domestic, ["TW", "臺灣", "US", None]) == [True, True, False, None]
