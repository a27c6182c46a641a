"""Configuration of the funnel jobs: report dates, business constants and rule tables.

Every hard-wired value of the funnel lives here, so one business's channel rules, statuses and
labels can be swapped without touching the operators. The defaults describe the venue-booking
service the jobs were written for.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


@dataclass(frozen=True)
class Match:
    """One text test on a column.

    ``pattern`` is an SQL LIKE pattern: ``%`` matches any run of characters and ``_`` any one
    character. Matching ignores case unless ``case_sensitive``; ``negate`` turns the test into
    "does not match". A NULL text fails every test, negated or not.
    """

    pattern: str
    negate: bool = False
    case_sensitive: bool = False


def has(text: str) -> Match:
    """The column contains ``text``, ignoring case (Cyrillic included)."""
    return Match(f"%{text}%")


def lacks(text: str) -> Match:
    """The column does not contain ``text``, ignoring case."""
    return Match(f"%{text}%", negate=True)


def equals_ignoring_case(text: str) -> Match:
    """The whole column equals ``text``, ignoring case."""
    return Match(text)


def equals_exactly(text: str) -> Match:
    """The whole column equals ``text`` (case and spaces matter; ``_`` still matches one char)."""
    return Match(text, case_sensitive=True)


@dataclass(frozen=True)
class Rule:
    """A classification rule: ``label`` applies when any clause of ``when`` holds.

    A clause is a tuple of ``Match`` tests that must all hold. Rules are tried in order and the
    first one that holds wins.
    """

    label: str
    when: tuple[tuple[Match, ...], ...]


def rule(label: str, *clauses: tuple[Match, ...] | Match) -> Rule:
    """Build a rule from clauses; a bare ``Match`` is a one-test clause."""
    norm = tuple(c if isinstance(c, tuple) else (c,) for c in clauses)
    return Rule(label, norm)


# Tracker-name rules for installs, in priority order. The rule for vk_ads is the only one that
# differs from the click rules below.
INSTALL_SOURCE_RULES: tuple[Rule, ...] = (
    rule("tg_ads", (has("telegram"), lacks("smm"))),
    rule("tg_posev", has("telegram_posev")),
    rule("mytarget", has("mytarget")),
    rule("vk_ads", (has("vk"), has("twiga"))),
    rule("vk_posev", has("vk_posev")),
    rule("yandex", has("яндекс.директ")),
    rule("organic", equals_ignoring_case("unknown")),
    rule("PR Zalomir", has("pr"), has("smm")),
    rule("ritmo.example", has("ritmo"), has("танцы ритмо")),
    rule("zalomir", has("zalomir")),
)

# Tracker-name rules for clicks on tracking links, in priority order.
CLICK_SOURCE_RULES: tuple[Rule, ...] = (
    rule("tg_ads", (has("telegram"), lacks("smm"))),
    rule("tg_posev", has("telegram_posev")),
    rule("mytarget", has("mytarget")),
    rule("vk_ads", (has("vk"), lacks("ritmo"))),
    rule("vk_posev", has("vk_posev")),
    rule("yandex", has("яндекс.директ")),
    rule("organic", equals_ignoring_case("unknown")),
    rule("PR Zalomir", has("pr"), has("smm")),
    rule("ritmo.example", has("ritmo"), has("танцы ритмо")),
    rule("zalomir", has("zalomir")),
)

# UTM-source rules for web sessions that carry an order id (web conversions). The first rule
# wants the exact tag; a NULL tag falls back to the traffic type.
WEB_CONVERSION_SOURCE_RULES: tuple[Rule, ...] = (
    rule("yandex", equals_exactly("yandex")),
    rule("vk_ads", has("vk")),
    rule("vk_posev", has("vk_posev")),
    rule("mytarget", has("mytarget")),
    rule("tg_ads", has("telegram")),
    rule("tg_posev", has("telegram_posev")),
)

# UTM-source rules for web visits; unlike conversions, any tag holding "yandex" is yandex.
WEB_VISIT_SOURCE_RULES: tuple[Rule, ...] = (
    rule("yandex", has("yandex")),
    rule("vk_ads", has("vk")),
    rule("vk_posev", has("vk_posev")),
    rule("mytarget", has("mytarget")),
    rule("tg_ads", has("telegram")),
    rule("tg_posev", has("telegram_posev")),
)

# Platform of a tracker: QR codes are web traffic landing in the app, everything else is mobile.
TRACKER_PLATFORM_RULES: tuple[Rule, ...] = (rule("web QR", has("qr")),)
TRACKER_PLATFORM_DEFAULT = "mobile"

# Platform of an ad campaign: app-store campaigns are mobile, everything else is web.
CAMPAIGN_PLATFORM_RULES: tuple[Rule, ...] = (rule("mobile", has("ios"), has("android")),)
CAMPAIGN_PLATFORM_DEFAULT = "web"

# Display labels of source codes: whole-text, case-sensitive LIKE patterns, first match wins.
SOURCE_LABELS: tuple[tuple[str, str], ...] = (
    ("vk_ads", "Вконтакте"),
    ("vk_posev", "Вконтакте Посевы"),
    ("mytarget", "МайТаргет"),
    ("yandex", "Яндекс"),
    ("tg_ads", "Телеграм"),
    ("tg_posev", "Телеграм Посевы"),
    ("organic", "Органика"),
    ("other", "Другой источник"),
    ("direct", "Прямой переход"),
    ("internal", "Внутренние переходы"),
    ("referral", "Ссылки на сайтах"),
    ("social", "Социальные сети"),
    ("ad", "Рекламный трафик"),
    ("messenger", "Мессенджеры"),
)

# Source codes that are paid advertising; everything else, NULL included, is not.
PAID_SOURCES: tuple[str, ...] = ("yandex", "mytarget", "vk_ads", "vk_posev")


@dataclass(frozen=True)
class FunnelConfig:
    """Parameters of the funnel report and the jobs built from its steps.

    ``report_start`` bounds events, install counts, clicks and web sessions; ``history_start``
    bounds the install lookback and the CRM history; ``as_of`` is the first day withheld from the
    report (spend is kept up to and including it). ``as_of`` defaults to the current date.
    """

    report_start: dt.date = dt.date(2022, 10, 25)
    history_start: dt.date = dt.date(2022, 1, 1)
    as_of: dt.date | None = None
    conversion_event: str = "Бронирование успешно выполнено"
    # An extracted order id is valid when it is longer than this many characters.
    max_invalid_id_length: int = 10
    closed_status: int = 10
    cancelled_status: int = 11
    platform_mobile: str = "mobile"
    platform_web: str = "web"
    web_conversion_status: str = "first_metrika"
    paid_label: str = "Реклама"
    unpaid_label: str = "Не реклама"
    unknown_dimension: str = "Не определено"
    unknown_sphere: str = "Не определена"
    no_sphere: str = "нет"
    install_source_rules: tuple[Rule, ...] = INSTALL_SOURCE_RULES
    click_source_rules: tuple[Rule, ...] = CLICK_SOURCE_RULES
    web_conversion_source_rules: tuple[Rule, ...] = WEB_CONVERSION_SOURCE_RULES
    web_visit_source_rules: tuple[Rule, ...] = WEB_VISIT_SOURCE_RULES
    tracker_platform_rules: tuple[Rule, ...] = TRACKER_PLATFORM_RULES
    tracker_platform_default: str = TRACKER_PLATFORM_DEFAULT
    campaign_platform_rules: tuple[Rule, ...] = CAMPAIGN_PLATFORM_RULES
    campaign_platform_default: str = CAMPAIGN_PLATFORM_DEFAULT
    source_labels: tuple[tuple[str, str], ...] = SOURCE_LABELS
    paid_sources: tuple[str, ...] = PAID_SOURCES

    def resolved_as_of(self) -> dt.date:
        """``as_of``, or today when it was left unset."""
        return self.as_of if self.as_of is not None else dt.date.today()


DEFAULT_CONFIG = FunnelConfig()
