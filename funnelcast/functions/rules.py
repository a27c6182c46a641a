"""Rule tables compiled to Spark column expressions.

Rules become one ``CASE WHEN`` chain of ``LIKE``/``ILIKE`` tests, evaluated inside whole-stage
codegen; no Python runs per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, FunnelConfig, Match, Rule


def match_column(col: Column, m: Match) -> Column:
    test = col.like(m.pattern) if m.case_sensitive else col.ilike(m.pattern)
    return ~test if m.negate else test


def rule_condition(col: Column, r: Rule) -> Column:
    clauses = []
    for clause in r.when:
        cond = match_column(col, clause[0])
        for m in clause[1:]:
            cond = cond & match_column(col, m)
        clauses.append(cond)
    out = clauses[0]
    for c in clauses[1:]:
        out = out | c
    return out


def any_rule_holds(col: Column, rules: Sequence[Rule]) -> Column:
    """True when some rule holds, false otherwise (NULL text included)."""
    out = F.lit(False)
    for r in rules:
        out = out | F.coalesce(rule_condition(col, r), F.lit(False))
    return out


def classify(col: Column, rules: Sequence[Rule], otherwise: Column) -> Column:
    """Label of the first rule that holds, else ``otherwise``."""
    expr = None
    for r in rules:
        cond = rule_condition(col, r)
        expr = F.when(cond, F.lit(r.label)) if expr is None else expr.when(cond, F.lit(r.label))
    return otherwise if expr is None else expr.otherwise(otherwise)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def install_source(tracker: Column | str, cfg: FunnelConfig = DEFAULT_CONFIG) -> Column:
    """Marketing source of an install from its tracker name; unmatched names pass through."""
    t = _col(tracker)
    return classify(t, cfg.install_source_rules, t)


def click_source(tracker: Column | str, cfg: FunnelConfig = DEFAULT_CONFIG) -> Column:
    """Marketing source of a tracking-link click from its tracker name."""
    t = _col(tracker)
    return classify(t, cfg.click_source_rules, t)


def tracker_platform(tracker: Column | str, cfg: FunnelConfig = DEFAULT_CONFIG) -> Column:
    """``web QR`` for QR trackers, ``mobile`` for any other tracker, NULL included."""
    return classify(_col(tracker), cfg.tracker_platform_rules, F.lit(cfg.tracker_platform_default))


def campaign_platform(campaign: Column | str, cfg: FunnelConfig = DEFAULT_CONFIG) -> Column:
    """``mobile`` for app-store campaigns, ``web`` otherwise (NULL included)."""
    return classify(_col(campaign), cfg.campaign_platform_rules, F.lit(cfg.campaign_platform_default))


def _web_source(utm: Column, traffic: Column, rules: Sequence[Rule]) -> Column:
    fallback = F.when(utm.isNull(), traffic).otherwise(utm)
    return classify(utm, rules, fallback)


def web_conversion_source(
    utm: Column | str, traffic: Column | str, cfg: FunnelConfig = DEFAULT_CONFIG
) -> Column:
    """Source of a web conversion from its UTM tag; a NULL tag gives the traffic type."""
    return _web_source(_col(utm), _col(traffic), cfg.web_conversion_source_rules)


def web_visit_source(utm: Column | str, traffic: Column | str, cfg: FunnelConfig = DEFAULT_CONFIG) -> Column:
    """Source of a web visit from its UTM tag; a NULL tag gives the traffic type."""
    return _web_source(_col(utm), _col(traffic), cfg.web_visit_source_rules)


def paid_flag(source: Column | str, cfg: FunnelConfig = DEFAULT_CONFIG) -> Column:
    """``Реклама`` for paid source codes, ``Не реклама`` for all others and NULL."""
    s = _col(source)
    return F.when(s.isin(*cfg.paid_sources), F.lit(cfg.paid_label)).otherwise(F.lit(cfg.unpaid_label))


def source_label(source: Column | str, cfg: FunnelConfig = DEFAULT_CONFIG) -> Column:
    """Display label of a source code: first whole-text case-sensitive pattern, else the code."""
    s = _col(source)
    expr = None
    for pattern, label in cfg.source_labels:
        cond = s.like(pattern)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return s if expr is None else expr.otherwise(s)


# ---------------------------------------------------------------------------------------------
# The same rules as SQL text, for cross-checking the Spark plans with another engine.


def _sql_text(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def _match_sql(col: str, m: Match) -> str:
    op = "LIKE" if m.case_sensitive else "ILIKE"
    test = f"{col} {op} {_sql_text(m.pattern)}"
    return f"NOT ({test})" if m.negate else test


def rule_condition_sql(col: str, r: Rule) -> str:
    return " OR ".join("(" + " AND ".join(_match_sql(col, m) for m in clause) + ")" for clause in r.when)


def classify_sql(col: str, rules_: Sequence[Rule], otherwise: str) -> str:
    """``CASE`` expression equivalent to ``classify``; ``otherwise`` is SQL text."""
    whens = " ".join(f"WHEN {rule_condition_sql(col, r)} THEN {_sql_text(r.label)}" for r in rules_)
    return f"(CASE {whens} ELSE {otherwise} END)"


def labels_sql(col: str, labels: Sequence[tuple[str, str]]) -> str:
    whens = " ".join(f"WHEN {col} LIKE {_sql_text(p)} THEN {_sql_text(lbl)}" for p, lbl in labels)
    return f"(CASE {whens} ELSE {col} END)"
