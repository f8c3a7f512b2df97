"""Parse review memos and check them against evidence packets.

Parsing is JVM-side: ``try_parse_json`` into a VARIANT, then every required
field is type-checked with ``schema_of_variant`` (strings must be strings,
lists must be lists of the right element type); extra keys are allowed. A text
counts only when it is, as a whole, one JSON object.

Validation uses higher-order array functions against the line's packet:
forbidden wording, the exact deterministic recommendation, at most four
evidence items, approved signal names, cited packet fields that exist and are
not null, data-quality routing wording and policy claims. Memos only support
human review; a failed check never decides anything about a claim.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payscope.operators.review import PACKET_FIELDS

# Wording a memo must never use, in reporting order.
PROHIBITED_TERMS = [
    "fraud",
    "fraudulent",
    "improper",
    "overcharged",
    "deny",
    "denial",
    "reject",
    "illegal",
    "guilty",
    "overpayment confirmed",
    "auto-clear",
    "payment action",
]

# Evidence signal names a memo may cite.
APPROVED_SIGNALS = [
    "Audit Priority Score",
    "Payment Deviation",
    "Stage 4 Price Risk",
    "Stage 5 Multivariate Risk",
    "Data Quality Status",
]

# Policy claims a memo may not make while no policy text is available.
POLICY_TERMS = ["violated policy", "policy violation", "contract violation", "fee schedule violation"]

STRING_FIELDS = ["review_recommendation", "priority_summary", "data_quality_status", "limitations"]

EVIDENCE_TYPE = "array<struct<signal:string,finding:string,source_fields:array<string>>>"


def _type_of(v: Column, path: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(v, path, "variant"))


def _is_string(v: Column, path: str) -> Column:
    return F.coalesce(_type_of(v, path) == "STRING", F.lit(False))


def _items(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "array<variant>")


def _is_string_list(v: Column, path: str) -> Column:
    is_array = F.coalesce(_type_of(v, path).startswith("ARRAY"), F.lit(False))
    all_strings = F.forall(_items(v, path), lambda e: F.coalesce(F.schema_of_variant(e) == "STRING", F.lit(False)))
    return is_array & F.coalesce(all_strings, F.lit(False))


def _evidence_ok(v: Column) -> Column:
    def item_ok(e):
        obj = F.coalesce(F.schema_of_variant(e).startswith("OBJECT"), F.lit(False))
        return obj & _is_string(e, "$.signal") & _is_string(e, "$.finding") & _is_string_list(e, "$.source_fields")

    is_array = F.coalesce(_type_of(v, "$.evidence").startswith("ARRAY"), F.lit(False))
    return is_array & F.coalesce(F.forall(_items(v, "$.evidence"), item_ok), F.lit(False))


def parse_memos(memos: DataFrame) -> DataFrame:
    """Every memo row with parse_ok, parse_error and the typed memo fields (null when not parsed)."""
    text = F.col("memo_text")
    whole_object = text.rlike(r"^\s*\{") & text.rlike(r"\}\s*$")
    v = F.try_parse_json(text)
    # A parser may stop after the first value. Inside brackets and as a field the text must be one whole value.
    inside = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    one_item = F.size(F.try_variant_get(inside, "$", "array<variant>")) == 1
    as_field = F.try_parse_json(F.concat(F.lit('{"m":'), text, F.lit("}"))).isNotNull()
    whole_object = whole_object & F.coalesce(one_item, F.lit(False)) & as_field
    is_object = F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))
    field_checks = [(f, _is_string(v, f"$.{f}")) for f in STRING_FIELDS] + [
        ("recommended_checks", _is_string_list(v, "$.recommended_checks")),
        ("evidence", _evidence_ok(v)),
    ]
    bad_fields = F.filter(
        F.array(*[F.when(~ok, F.lit(name)) for name, ok in field_checks]), lambda x: x.isNotNull()
    )
    error = (
        F.when(text.isNull() | (F.trim(text) == ""), "empty memo text")
        .when(~F.coalesce(whole_object, F.lit(False)) | v.isNull(), "not a single JSON object")
        .when(~is_object, "not a JSON object")
        .when(F.size(bad_fields) > 0, F.concat(F.lit("missing or mistyped fields: "), F.array_join(bad_fields, ", ")))
    )
    x = memos.withColumn("_v", v).withColumn("parse_error", error).withColumn("parse_ok", F.col("parse_error").isNull())
    ok = F.col("parse_ok")
    vv = F.col("_v")
    return x.withColumns(
        {
            "review_recommendation": F.when(ok, F.variant_get(vv, "$.review_recommendation", "string")),
            "priority_summary": F.when(ok, F.variant_get(vv, "$.priority_summary", "string")),
            "data_quality_status": F.when(ok, F.variant_get(vv, "$.data_quality_status", "string")),
            "memo_limitations": F.when(ok, F.variant_get(vv, "$.limitations", "string")),
            "recommended_checks": F.when(ok, F.variant_get(vv, "$.recommended_checks", "array<string>")),
            "evidence": F.when(ok, F.variant_get(vv, "$.evidence", EVIDENCE_TYPE)),
        }
    ).withColumn("evidence_count", F.size("evidence").cast("int")).withColumn(
        "evidence_count", F.when(ok, F.col("evidence_count"))
    ).drop("_v")


def memo_check_text(parsed: DataFrame) -> Column:
    """Lower-cased JSON text of all memo fields except limitations."""
    return F.lower(
        F.to_json(
            F.struct(
                "review_recommendation", "priority_summary", "evidence", "recommended_checks", "data_quality_status"
            )
        )
    )


def validate_memos(parsed: DataFrame, packets: DataFrame) -> DataFrame:
    """Parsed memos joined to their packet with prohibited_terms, errors, error_count, validation_passed."""
    ok = parsed.where(F.col("parse_ok"))
    null_map = F.create_map(*[x for f in PACKET_FIELDS for x in (F.lit(f), F.col(f).isNull())])
    pk = packets.select(
        "CLAIM_LINE_ID",
        F.col("required_review_recommendation").alias("_req"),
        F.col("data_quality_review").alias("_dq"),
        F.col("policy_text_available").alias("_policy"),
        null_map.alias("_nulls"),
    )
    x = ok.join(pk, ["CLAIM_LINE_ID"], "inner").withColumn("_t", memo_check_text(ok))
    t = F.col("_t")
    rec = F.col("review_recommendation")
    rec_low = F.lower(rec)
    fields = F.array(*[F.lit(f) for f in PACKET_FIELDS])
    prohibited = F.filter(F.array(*[F.lit(p) for p in PROHIBITED_TERMS]), lambda term: F.instr(t, term) > 0)
    approved = F.array(*[F.lit(s) for s in APPROVED_SIGNALS])
    evidence = F.coalesce(F.col("evidence"), F.array())
    bad_signals = F.size(F.filter(evidence, lambda e: ~F.array_contains(approved, e["signal"])))
    bad_fields = F.aggregate(
        evidence,
        F.lit(0),
        lambda acc, e: acc
        + F.size(
            F.filter(
                F.coalesce(e["source_fields"], F.array()),
                lambda f: ~F.array_contains(fields, f) | F.coalesce(F.try_element_at(F.col("_nulls"), f), F.lit(True)),
            )
        ),
    )
    dq = F.coalesce(F.col("_dq"), F.lit(False))
    no_policy = ~F.coalesce(F.col("_policy"), F.lit(False))
    policy_hits = [F.when(no_policy & (F.instr(t, p) > 0), 1).otherwise(0) for p in POLICY_TERMS]
    errors = (
        F.when(F.size(prohibited) > 0, 1).otherwise(0)
        + F.when(F.coalesce(rec != F.col("_req"), F.lit(True)), 1).otherwise(0)
        + F.when(F.size(evidence) > 4, 1).otherwise(0)
        + bad_signals
        + bad_fields
        + F.when(dq & ~F.coalesce(F.instr(rec_low, "data-quality review") > 0, F.lit(False)), 1).otherwise(0)
        + F.when(
            dq & (F.instr(rec_low, "analyst review") > 0) & ~(F.instr(rec_low, "data-quality") > 0), 1
        ).otherwise(0)
        + sum(policy_hits[1:], policy_hits[0])
    )
    return (
        x.withColumn("prohibited_terms", prohibited)
        .withColumn("error_count", errors.cast("int"))
        .withColumn("validation_passed", F.col("error_count") == 0)
        .drop("_t", "_req", "_dq", "_policy", "_nulls")
    )
