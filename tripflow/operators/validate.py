"""Schema contract, cleaning, checked conversion and quality rules.

``check_batch`` turns delivered rows into one frame that holds, per row, the
delivered values (struct ``_delivered``), the cleaned and converted values
under their target names, ``source_file`` and ``failed_rules``, the sorted
names of every rule the row breaks.  Valid rows are those with no failed
rule.  The work is a short chain of projections plus one broadcast lookup
per foreign key, so the whole check is a single pass over the batch.
Each stage refers to the previous one by column name, which keeps every
expression small and computed once per row.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tripflow.contracts import DatasetContract
from tripflow.functions.text import NULL_MARKERS
from tripflow.operators.joins import bounded_broadcast
from tripflow.session import apply_plan_settings

_TIME_PATTERN = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2})$"
_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


class SchemaContractError(ValueError):
    """The delivered columns do not match the dataset contract."""


def check_columns(columns: list[str], contract: DatasetContract) -> None:
    """Fail on a missing required column, an undeclared column or a bad target name."""
    contract.validate_names()
    delivered = [c for c in columns if c != "source_file" and not c.startswith("_")]
    declared = set(contract.source_names)
    required = [c.source for c in contract.columns if not c.optional]
    missing = [c for c in required if c not in delivered]
    if missing:
        raise SchemaContractError(f"Missing required columns: {missing}")
    undeclared = [c for c in delivered if c not in declared]
    if undeclared:
        raise SchemaContractError(f"Undeclared columns: {undeclared}")


def delivered_columns(raw: DataFrame, contract: DatasetContract) -> list[Column]:
    """Delivered columns under their delivered names, absent optional ones as NULL text."""
    present = set(raw.columns)
    return [
        F.col(c.source) if c.source in present else F.lit(None).cast("string").alias(c.source)
        for c in contract.columns
    ]


def record_id(columns: list[str]) -> Column:
    """Content key: SHA-256 hex of the columns as text, NULL as '<NULL>', joined by '||'."""
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("<NULL>")) for c in columns]
    return F.sha2(F.concat_ws("||", *parts), 256)


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _lit(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


_NULL_MARKER_SQL = ", ".join(_lit(m) for m in NULL_MARKERS)
# Number endings and hexadecimal digits that conversion would accept, as in "5d" or "0x1p3".
_NOT_DECIMAL = "[dDfFxX]"
_INT_RANGE = (-2147483648, 2147483647)


def _clean_sql(ref: str) -> str:
    trimmed = f"btrim({ref}, ' ')"
    return f"CASE WHEN {trimmed} NOT IN ({_NULL_MARKER_SQL}) THEN {trimmed} END"


def _finite_sql(ref: str) -> str:
    return f"CASE WHEN NOT isnan({ref}) AND abs({ref}) != double('inf') THEN {ref} END"


def _int_sql(ref: str) -> str:
    t = f"(CASE WHEN {ref} >= 0 THEN floor({ref}) ELSE ceil({ref}) END)"
    return f"CASE WHEN {t} BETWEEN {_INT_RANGE[0]} AND {_INT_RANGE[1]} THEN CAST({t} AS INT) END"


def check_batch(
    raw: DataFrame,
    contract: DatasetContract,
    parents: dict[str, DataFrame] | None = None,
    *,
    null_rule_on_cleaned: bool = False,
    parent_bounds: dict[str, DataFrame] | None = None,
) -> DataFrame:
    """Clean, convert and validate delivered rows against ``contract``.

    Output columns: the stored columns of the contract (target names, key,
    observation timestamp, partition columns), ``source_file``,
    ``_delivered`` (struct of delivered values) and ``failed_rules``.

    Rule names are ``cast:<column>`` (a non-NULL cleaned value that does not
    convert), ``not_null:<column>``, ``range:<column>`` and
    ``reference:<column>``.  ``null_rule_on_cleaned`` reports a key column's
    ``not_null`` rule only when its cleaned text is missing (a value that
    fails conversion then reports just its ``cast`` rule); by default the
    converted value is checked.  ``parent_bounds`` optionally gives, per
    parent, a frame with at least as many rows (see ``bounded_broadcast``).

    The stages are written as SQL expressions over the previous stage's
    columns, so building the plan costs a handful of calls into Spark and
    every expression is evaluated once per row.
    """
    apply_plan_settings(raw.sparkSession)
    schema = raw.schema
    present = set(schema.names)
    check_columns(schema.names, contract)
    text_cols = {f.name for f in schema.fields if isinstance(f.dataType, StringType)}
    types = {f.name: f.dataType.simpleString() for f in schema.fields}
    specs = list(contract.columns)

    def is_text(source: str) -> bool:
        return source not in present or source in text_cols

    def c_(name: str) -> str:
        return _q(f"_c_{name}")

    def d_(name: str) -> str:
        return _q(f"_d_{name}")

    # Stage 1: cleaned text (or typed pass-through) and the delivered values.
    stage1 = []
    delivered = []
    for s in specs:
        src = _q(s.source) if s.source in present else "CAST(NULL AS STRING)"
        stage1.append(f"{_clean_sql(src) if is_text(s.source) else src} AS {c_(s.name)}")
        delivered.append(f"{_lit(s.source)}, {src}")
    stage1.append("source_file")
    stage1.append(f"named_struct({', '.join(delivered)}) AS _delivered")
    df = raw.selectExpr(*stage1)

    # Stage 2: numeric parse of text, once per column.
    parsed = [
        f"CASE WHEN NOT {c_(s.name)} RLIKE '{_NOT_DECIMAL}' THEN {_finite_sql(f'try_cast({c_(s.name)} AS DOUBLE)')} END AS {d_(s.name)}"
        for s in specs
        if is_text(s.source) and s.type in ("int", "double")
    ]
    if parsed:
        df = df.selectExpr("*", *parsed)

    # Stage 3: converted values (and the observation-time text, if any).
    values = []
    for s in specs:
        c = c_(s.name)
        if is_text(s.source):
            if s.type == "string":
                v = c
            elif s.type == "int":
                v = _int_sql(d_(s.name))
            elif s.type == "double":
                v = d_(s.name)
            elif s.type == "date":
                v = f"CASE WHEN {c} RLIKE {_lit(_DATE_PATTERN)} THEN try_to_date({c}, 'yyyy-MM-dd') END"
            else:
                v = f"try_cast({c} AS {s.type})"
        else:
            v = c if types[s.source] == s.type else f"try_cast({c} AS {s.type})"
        values.append(f"{v} AS {_q(s.name)}")
    ts = contract.timestamp
    if ts is not None and ts.mode in ("concat", "pattern"):
        values.append(f"concat_ws(' ', {', '.join(c_(x) for x in ts.columns)}) AS _ts_text")
    df = df.selectExpr(*[c_(s.name) for s in specs], *values, "source_file", "_delivered")

    # Stage 4: derived observation timestamp and generated key.
    derived = []
    if ts is not None:
        if ts.mode == "components":
            y, m, d, h = (_q(x) for x in ts.columns)
            obs = f"try_make_timestamp_ntz({y}, {m}, {d}, {h}, 0, 0)"
        elif ts.mode == "concat":
            pat = _lit(_TIME_PATTERN)
            parts = ", ".join(f"CAST(regexp_extract(_ts_text, {pat}, {i}) AS INT)" for i in range(1, 6))
            obs = f"CASE WHEN _ts_text RLIKE {pat} THEN try_make_timestamp_ntz({parts}, 0) END"
        elif ts.mode == "pattern":
            # Read as UTC and counted from 1970, so no local clock change moves or drops a time.
            micros = f"unix_micros(try_to_timestamp(concat(_ts_text, 'Z'), {_lit(ts.pattern + 'XXX')}))"
            seconds = f"CAST(CAST({micros} AS DECIMAL(18, 0)) * 0.000001BD AS DECIMAL(18, 6))"
            obs = f"TIMESTAMP_NTZ '1970-01-01 00:00:00' + make_dt_interval(0, 0, 0, {seconds})"
        else:
            raise ValueError(f"Unknown timestamp mode: {ts.mode}")
        derived.append(f"{obs} AS {_q(ts.target)}")
    if contract.generate_key:
        parts = ", ".join(f"coalesce(CAST({_q(c)} AS STRING), '<NULL>')" for c in contract.target_names)
        derived.append(f"sha2(concat_ws('||', {parts}), 256) AS {_q(contract.key[0])}")
    if derived:
        keep = [x for x in df.columns if x != "_ts_text"]
        df = df.selectExpr(*[_q(x) for x in keep], *derived)

    # Stage 5: foreign keys, as left joins to the distinct parent keys.
    markers = []
    for i, ref in enumerate(contract.references):
        if parents is None or ref.parent not in parents:
            raise ValueError(f"Reference table not found: {ref.parent}")
        marker = f"_ref_{i}"
        keys = (
            parents[ref.parent]
            .select(F.col(ref.parent_column).alias(marker))
            .where(F.col(marker).isNotNull())
            .distinct()
        )
        bound = (parent_bounds or {}).get(ref.parent)
        df = df.join(bounded_broadcast(keys, bound=bound), F.col(ref.column) == F.col(marker), "left")
        markers.append((ref.column, marker))

    # Stage 6: rule names, year and month, final column order.
    broken: list[tuple[str, str]] = []  # (condition under which the rule fails, rule name)
    for s in specs:
        if s.type != "string" or not is_text(s.source):
            broken.append((f"{c_(s.name)} IS NOT NULL AND {_q(s.name)} IS NULL", f"cast:{s.name}"))
    key_checks = [] if contract.generate_key else list(contract.key)
    names = {s.name for s in specs}
    for c in key_checks + [c for c in contract.not_null if c not in key_checks]:
        probe = c_(c) if (null_rule_on_cleaned and c in names) else _q(c)
        broken.append((f"{probe} IS NULL", f"not_null:{c}"))
    for c, (lo, hi) in contract.ranges.items():
        bad = []
        if lo is not None:
            bad.append(f"{_q(c)} < {lo}")
        if hi is not None:
            bad.append(f"NOT ({_q(c)} <= {hi})")
        broken.append((f"{_q(c)} IS NOT NULL AND ({' OR '.join(bad)})", f"range:{c}"))
    for column, marker in markers:
        broken.append((f"{_q(column)} IS NOT NULL AND {marker} IS NULL", f"reference:{column}"))
    # The rule-name array is assembled only for rows that fail a rule; valid
    # rows take the code-generated fast path and an empty array.
    any_broken = " OR ".join(f"coalesce({cond}, false)" for cond, _ in broken) or "false"
    rules = ", ".join(f"CASE WHEN {cond} THEN '{name}' END" for cond, name in broken)
    failed = (
        f"CASE WHEN {any_broken} "
        f"THEN array_sort(array_distinct(filter(array({rules}), x -> x IS NOT NULL))) "
        f"ELSE CAST(array() AS ARRAY<STRING>) END AS failed_rules"
    )
    out = [_q(s.name) for s in specs if s.stored]
    if contract.generate_key:
        out.append(_q(contract.key[0]))
    if ts is not None:
        out.append(_q(ts.target))
    if contract.partition_columns:
        src = _q(contract.partition_source)
        out += [f"year({src}) AS year", f"month({src}) AS month"]
    checked = df.selectExpr(*out, "source_file", "_delivered", failed)
    # Observing the checked rows counts them as a side effect of the scan, and
    # the observation also keeps Catalyst from pushing the valid/rejected
    # filters below the rule projection, where every conversion would be
    # inlined into the filter and evaluated twice per row.
    return checked.observe(
        f"checked_{contract.name}_{uuid.uuid4().hex[:8]}",
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.size("failed_rules") > 0).alias("rejected"),
    )


def valid_rows(checked: DataFrame) -> DataFrame:
    """Rows that pass every rule, without the bookkeeping columns."""
    return checked.where(F.size("failed_rules") == 0).drop("_delivered", "failed_rules")


def rejected_rows(checked: DataFrame) -> DataFrame:
    """Rows that fail a rule: delivered names and values, source_file and failed_rules."""
    return checked.where(F.size("failed_rules") > 0).select("_delivered.*", "source_file", "failed_rules")
