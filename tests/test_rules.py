"""Classification rules, payload fields and labels on hand-picked texts."""

import pytest
from pyspark.sql import functions as F

from funnelcast.config import DEFAULT_CONFIG
from funnelcast.functions import payload, rules

# tracker name, install source, click source, platform
TRACKERS = [
    ("Telegram_Ads", "tg_ads", "tg_ads", "mobile"),
    ("SMM telegram_posev", "tg_posev", "tg_posev", "mobile"),
    ("myTarget_app", "mytarget", "mytarget", "mobile"),
    ("VK Twiga", "vk_ads", "vk_ads", "mobile"),
    ("vk_posev_jan", "vk_posev", "vk_ads", "mobile"),
    ("ЯНДЕКС.Директ app", "yandex", "yandex", "mobile"),
    ("Яндекс Директ app", "Яндекс Директ app", "Яндекс Директ app", "mobile"),
    ("Unknown", "organic", "organic", "mobile"),
    (" unknown", " unknown", " unknown", "mobile"),
    ("promo QR-poster", "PR Zalomir", "PR Zalomir", "web QR"),
    ("Ritmo QR", "ritmo.example", "ritmo.example", "web QR"),
    ("ritmo vk_posev", "vk_posev", "vk_posev", "mobile"),
    ("Танцы ритмо весна", "ritmo.example", "ritmo.example", "mobile"),
    ("Zalomir site", "zalomir", "zalomir", "mobile"),
    ("QR flyer studios", "QR flyer studios", "QR flyer studios", "web QR"),
    ("vk group", "vk group", "vk_ads", "mobile"),
    ("Tele gram test", "Tele gram test", "Tele gram test", "mobile"),
    (None, None, None, "mobile"),
]


def test_tracker_rules(spark):
    df = spark.createDataFrame([(t[0],) for t in TRACKERS], "tracker_name string")
    got = df.select(
        "tracker_name",
        rules.install_source("tracker_name").alias("i"),
        rules.click_source("tracker_name").alias("c"),
        rules.tracker_platform("tracker_name").alias("p"),
    ).collect()
    assert sorted((r[0] or "", r[1], r[2], r[3]) for r in got) == sorted((t[0] or "", *t[1:]) for t in TRACKERS)


# utm, traffic, conversion source, visit source
UTMS = [
    ("yandex", "ad", "yandex", "yandex"),
    ("Yandex_cpc", "ad", "Yandex_cpc", "yandex"),
    (" yandex", "ad", " yandex", "yandex"),
    ("VK-ads", "social", "vk_ads", "vk_ads"),
    ("vk_posev", "social", "vk_ads", "vk_ads"),
    ("telegram_posev", "social", "tg_ads", "tg_ads"),
    ("mytarget", "ad", "mytarget", "mytarget"),
    ("", "direct", "", ""),
    (None, "direct", "direct", "direct"),
    (None, None, None, None),
    ("newsletter", "referral", "newsletter", "newsletter"),
]


def test_web_rules(spark):
    df = spark.createDataFrame([u[:2] for u in UTMS], "utm_source string, traffic_source string")
    got = df.select(
        "utm_source",
        "traffic_source",
        rules.web_conversion_source("utm_source", "traffic_source").alias("c"),
        rules.web_visit_source("utm_source", "traffic_source").alias("v"),
    ).collect()
    assert sorted(tuple(str(x) for x in r) for r in got) == sorted(tuple(str(x) for x in u) for u in UTMS)


@pytest.mark.parametrize(
    "campaign, platform",
    [("brand_iOS", "mobile"), ("app_android", "mobile"), ("studios", "mobile"), ("site", "web"), (None, "web")],
)
def test_campaign_platform(spark, campaign, platform):
    df = spark.createDataFrame([(campaign,)], "campaign string")
    assert df.select(rules.campaign_platform("campaign")).first()[0] == platform


def test_labels_and_paid_flag(spark):
    codes = ["vk_ads", "vk-ads", "Yandex", "yandex", "direct", "tg_ads", "ad", "zalomir", None]
    df = spark.createDataFrame([(c,) for c in codes], "source string")
    got = {r[0]: (r[1], r[2]) for r in df.select("source", rules.source_label("source"), rules.paid_flag("source")).collect()}
    assert got["vk_ads"] == ("Вконтакте", "Реклама")
    assert got["vk-ads"] == ("Вконтакте", "Не реклама")
    assert got["Yandex"] == ("Yandex", "Не реклама")
    assert got["yandex"] == ("Яндекс", "Реклама")
    assert got["direct"] == ("Прямой переход", "Не реклама")
    assert got["tg_ads"] == ("Телеграм", "Не реклама")
    assert got["ad"] == ("Рекламный трафик", "Не реклама")
    assert got["zalomir"] == ("zalomir", "Не реклама")
    assert got[None] == (None, "Не реклама")


# payload, id, sphere (NULL as None); the texts are made up for the test
PAYLOADS = [
    ('{"Dance":{"id":"100000000001"}}', "100000000001", "Dance"),
    ('{"Dance":{"id":"100000000001","x":"y"}}', '100000000001","x":"y', "Dance"),
    ('{"Dance":{"id":"a00000000001"}}', None, "Dance"),
    ('{"Dance":{"id":100000000001}}', None, "Dance"),
    ('{"A":{"b":{"id":"100000000001"}}}', "100000000001", 'A":{"b'),
    ('{"Dance": {"id": "100000000001"}}', None, None),
    ('{"":{"id":"100000000001"}}', "100000000001", None),
    ('{"Dance":{"id":"1000\n00000001"}}', "1000\n00000001", "Dance"),
    ("{}", None, None),
    (None, None, None),
]


def test_payload_fields(spark):
    df = spark.createDataFrame([(p[0],) for p in PAYLOADS], "event_json string")
    got = df.select("event_json", payload.order_id("event_json"), payload.sphere("event_json")).collect()
    assert sorted(map(str, (tuple(r) for r in got))) == sorted(map(str, PAYLOADS))


def test_valid_id_length(spark):
    df = spark.createDataFrame([("1234567890",), ("12345678901",), (None,)], "id string")
    got = [r[0] for r in df.select(payload.is_valid_id("id", DEFAULT_CONFIG.max_invalid_id_length)).collect()]
    assert got == [False, True, False]


def test_any_rule_holds_is_never_null(spark):
    df = spark.createDataFrame([(None,), ("x",)], "t string")
    got = [r[0] for r in df.select(rules.any_rule_holds(F.col("t"), DEFAULT_CONFIG.install_source_rules)).collect()]
    assert got == [False, False]
