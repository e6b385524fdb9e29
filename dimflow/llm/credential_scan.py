"""Secret scan with linking of multipart credentials, on built-in functions.

Strong findings stand alone: assignments to names such as ``password``, access
identifiers, and long runs of hexadecimal digits. An opaque token or a service
address proves nothing by itself, so such weak candidates are reported only
when their complementary parts occur within ``REACH`` characters: a token near
an identifier, an address near an identifier and a token or assignment. Besides
access identifiers, weak ones count for this: temporary and other keys' ids, and
values named as a key id, client id or account name. They are reported only near
a token or assignment.

Defined cases: a null text counts as empty and has no findings; matches of one
kind never overlap, those of different kinds may; repeated rows are scanned alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimflow.llm.text_rules import computed_once

REACH = 300

# Strong kinds, in reporting order.
ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_ID = r"AKIA[A-Z0-9]{12,}"
HEX_RUN = r"[0-9a-f]{32,}"
MIN_ASSIGNED = 8
# Weak kinds: a token with upper case, lower case and digits; an address of a service.
_SIGN = "[A-Za-z0-9+/_=-]"
TOKEN = (rf"(?<!{_SIGN})(?={_SIGN}*?[0-9])(?={_SIGN}*?[a-z])(?={_SIGN}*?[A-Z]){_SIGN}{{20,}}")
ADDRESS = r"""https?://[^\s"'<>]+|[a-z0-9.-]+\.amazonaws\.com"""
# Identifiers that are no secret by themselves.
IDENTIFIER = (r"""(?i:(?:access_?key_?id|client_?id|account_?name)["']?\x20*[:=]\x20*["']?[A-Za-z0-9_.@:/-]{3,})"""
              r"|(?<![A-Za-z0-9])A(?:SIA|BIA|CCA|GPA|IDA|IPA|NPA|NVA|PKA|ROA|SCA)[A-Z0-9]{12,}")
KINDS = ("assign", "access", "hex", "token", "address", "identifier")

_SPANS = "array<struct<start:int,end:int,match:string>>"


def _spans(text: Column, pattern: str) -> Column:
    """All matches with their places in code points: what lies between matches gives the places."""
    between, found = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    walk = F.aggregate(
        F.arrays_zip(found.alias("m"), F.slice(between, 1, F.size(found)).alias("b")),
        F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("out")),
        lambda a, x: F.struct(
            (a["at"] + F.length(x["b"]) + F.length(x["m"])).alias("at"),
            F.array_append(a["out"], F.struct((a["at"] + F.length(x["b"])).alias("start"),
                                              (a["at"] + F.length(x["b"]) + F.length(x["m"])).alias("end"),
                                              x["m"].alias("match"))).cast(_SPANS).alias("out")),
        lambda a: a["out"])
    return F.when(text.rlike(pattern), walk).otherwise(F.array().cast(_SPANS))


def _scopes(spans: Column) -> Column:
    """The stretches within ``REACH`` of any of the sorted spans, merged where they touch."""
    begins = F.filter(spans, lambda x, i: (i == 0) | (F.get(spans, i - 1)["end"] + 2 * REACH < x["start"]))
    ends = F.filter(spans, lambda x, i: (i == F.size(spans) - 1) | (F.get(spans, i + 1)["start"] > x["end"] + 2 * REACH))
    return F.zip_with(begins, ends, lambda b, e: F.struct((b["start"] - REACH).alias("start"), (e["end"] + REACH).alias("end")))


def _within(span: Column, scopes: Column) -> Column:
    return F.exists(scopes, lambda s: (s["start"] < span["end"]) & (span["start"] < s["end"]))


def find_credentials(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``credentials``: an array of ``(start, rank, end)`` by start and kind; ``rank`` indexes ``KINDS``."""
    t = F.coalesce(F.col(text), F.lit(""))
    none = F.array().cast(_SPANS)
    found = docs.withColumns({"_assign": _spans(t, ASSIGNMENT), "_access": _spans(t, ACCESS_ID), "_hex": _spans(t, HEX_RUN)})
    found = found.withColumn("_assign", F.filter("_assign", lambda x: F.length(F.regexp_extract(x["match"], ASSIGNMENT, 2)) >= MIN_ASSIGNED))
    found = found.withColumn("_strong", F.concat("_assign", "_access", "_hex"))
    found = found.withColumn("_weak_ids", _spans(t, IDENTIFIER))
    found = found.withColumn("_weak_ids", F.filter("_weak_ids", lambda x: ~_within(x, F.col("_strong"))))
    near_id = F.size("_access") + F.size("_weak_ids") > 0
    found = found.withColumns({"_ids": _scopes(F.array_sort(F.concat("_access", "_weak_ids"))),
                               "_known": F.concat("_strong", "_weak_ids"),
                               "_tokens": F.when(near_id, _spans(t, TOKEN)).otherwise(none),
                               "_addresses": F.when(near_id, _spans(t, ADDRESS)).otherwise(none)})
    found = found.withColumn("_tokens", F.filter(
        "_tokens", lambda x: _within(x, F.col("_ids")) & ~_within(x, F.col("_known"))))
    found = found.withColumn("_secrets", _scopes(F.array_sort(F.concat("_assign", "_tokens"))))
    found = found.withColumns({
        "_addresses": F.filter("_addresses", lambda x: _within(x, F.col("_ids")) & _within(x, F.col("_secrets"))),
        "_weak_ids": F.filter("_weak_ids", lambda x: _within(x, F.col("_secrets")))})

    def ranked(spans: str, rank: int) -> Column:
        return F.transform(spans, lambda x: F.struct(x["start"].alias("start"), F.lit(rank).alias("rank"), x["end"].alias("end")))

    return found.withColumn("credentials", computed_once(F.sort_array(F.concat(
        ranked("_assign", 0), ranked("_access", 1), ranked("_hex", 2), ranked("_tokens", 3), ranked("_addresses", 4), ranked("_weak_ids", 5))))).drop(
        "_assign", "_access", "_hex", "_weak_ids", "_ids", "_strong", "_known", "_tokens", "_addresses", "_secrets")


def spans_text(credentials: Column) -> Column:
    """``kind:start:end`` of each finding, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(credentials, lambda x: F.concat_ws(":", F.get(kinds, x["rank"]), x["start"], x["end"])), ",")


def redact_credentials(docs: DataFrame, text: str = "text", mark: str = "[secret]") -> DataFrame:
    """``docs`` with every finding in its text replaced by ``mark``; overlapping findings become one."""
    t = F.col(text)
    cut = F.aggregate(
        "credentials", F.struct(F.lit(0).alias("at"), F.lit("").alias("out")),
        lambda a, x: F.struct(
            F.greatest(a["at"], x["end"]).alias("at"),
            F.when(x["start"] >= a["at"], F.concat(a["out"], F.substring(t, a["at"] + 1, x["start"] - a["at"]), F.lit(mark)))
            .otherwise(a["out"]).alias("out")),
        lambda a: F.concat(a["out"], F.substring(t, a["at"] + 1, F.length(t))))
    found = find_credentials(docs, text)
    return found.withColumn(text, F.when(F.size("credentials") > 0, cut).otherwise(t)).select(*docs.columns)
