"""Data-quality reports: rejected records, dictionary audits and the bucket
retention plan. Each one labels rows instead of dropping them silently."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bibliolake.functions.text import eid_problem, normalize_text
from bibliolake.operators.dictionaries import NAME_COLUMNS
from bibliolake.operators.matching import text_grams
from bibliolake.operators.relational import broadcast_if_small
from bibliolake.session import stored


def eid_quarantine(pubs: DataFrame) -> DataFrame:
    """Every line whose ``eid`` cannot give a document id, with the reason."""
    return pubs.select("eid", "source_file", "ingested_at", eid_problem("eid").alias("reason")).where(
        F.col("reason").isNotNull()
    )


def retention_plan(listing: DataFrame, key: str = "key") -> DataFrame:
    """Labels each object key ``keep`` or ``delete``; the first rule that applies decides.

    1. under ``gold/`` and ending in ``.csv`` or ``.metadata``: delete when it
       sits directly in ``gold/``, else keep;
    2. contains ``_$folder$``: delete;
    3. under ``OutputAnalysis/``: delete;
    otherwise keep (rule 0). Matching is exact on the raw key.
    """
    k = F.col(key)
    in_gold = k.startswith("gold/") & (k.endswith(".csv") | k.endswith(".metadata"))
    direct = F.instr(F.substring(k, 6, 1 << 30), "/") == 0
    rule = (
        F.when(in_gold, 1)
        .when(k.contains("_$folder$"), 2)
        .when(k.startswith("OutputAnalysis/"), 3)
        .otherwise(0)
    )
    action = (
        F.when(in_gold, F.when(direct, "delete").otherwise("keep"))
        .when(k.contains("_$folder$") | k.startswith("OutputAnalysis/"), "delete")
        .otherwise("keep")
    )
    return listing.select(k.alias("key"), action.alias("action"), rule.cast("int").alias("rule"))


def _items(compiled: Mapping[str, DataFrame]) -> DataFrame:
    """Every compiled alias as ``dictionary, name, priority, scope_uni,
    scope_city, alias, alias_lc`` (scope empty for city and university)."""
    parts = []
    for kind, df in compiled.items():
        scoped = kind == "school"
        parts.append(
            df.select(
                F.lit(kind).alias("dictionary"),
                F.col(NAME_COLUMNS[kind]).alias("name"),
                "priority",
                (F.lower("university") if scoped else F.lit("")).alias("scope_uni"),
                (F.lower("city") if scoped else F.lit("")).alias("scope_city"),
                "alias",
                F.lower("alias").alias("alias_lc"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def alias_conflicts(compiled: Mapping[str, DataFrame]) -> DataFrame:
    """Aliases that can never match (``unmatchable``), whose match an earlier
    entry always pre-empts (``shadowed``), or that another entry shares
    (``duplicate``). Shadowing candidates are found with the gram equi-join of
    ``matching``, so the audit never compares every pair of aliases."""
    items = _items(compiled)
    unmatchable = items.where(
        F.col("dictionary").isin("city", "university") & (F.col("alias_lc") != normalize_text("alias"))
    ).select("dictionary", "name", "alias", F.lit("unmatchable").alias("problem"))

    scope = ["dictionary", "scope_uni", "scope_city"]
    probes = items.select(*scope, "name", "priority", "alias", "alias_lc").withColumn(
        "gram", F.explode(text_grams(F.col("alias_lc")))
    )
    keys = broadcast_if_small(
        items.select(
            *scope,
            F.col("name").alias("o_name"),
            F.col("priority").alias("o_priority"),
            F.col("alias_lc").alias("o_alias_lc"),
            F.substring("alias_lc", 1, 3).alias("gram"),
        )
    )
    shadowed = (
        probes.join(keys, [*scope, "gram"])
        .where(
            (F.col("o_priority") < F.col("priority"))
            & (F.col("o_name") != F.col("name"))
            & F.col("alias_lc").contains(F.col("o_alias_lc"))
        )
        .select("dictionary", "name", "alias", F.lit("shadowed").alias("problem"))
        .distinct()
    )
    others = broadcast_if_small(
        items.select("dictionary", F.col("name").alias("o_name"), F.col("alias_lc"))
    )
    duplicate = (
        items.join(others, ["dictionary", "alias_lc"])
        .where(F.col("o_name") != F.col("name"))
        .select("dictionary", "name", "alias", F.lit("duplicate").alias("problem"))
        .distinct()
    )
    return unmatchable.unionByName(shadowed).unionByName(duplicate).distinct()


def alias_suggestions(unresolved: DataFrame, universities: DataFrame, max_distance: int = 2, min_length: int = 8) -> DataFrame:
    """Spellings in unresolved affiliations that nearly equal a university's alias.

    ``unresolved`` has ``affiliation`` and ``mentions``, ``universities`` the
    compiled aliases. An alias is cut into ``max_distance + 1`` segments. A
    spelling within the distance leaves one of them whole, moved by at most
    ``max_distance`` characters, so an equality join on segments finds every
    pair, and only those are compared in full."""
    pieces = F.array_distinct(F.transform(F.split("affiliation", ","), normalize_text))
    spellings = unresolved.select(F.explode(pieces).alias("spelling"), "mentions").where("spelling != ''")
    spellings = stored(spellings.groupBy("spelling").agg(F.sum("mentions").alias("mentions")))
    aliases = universities.select(F.col(NAME_COLUMNS["university"]).alias("university"), F.lower("alias").alias("alias"))
    aliases = aliases.where(F.length("alias") >= min_length).distinct()

    parts = max_distance + 1
    first = lambda size, part: F.floor(size * part / parts).cast("int")
    cut = lambda text, size, part, moved: F.substring(text, first(size, part) + 1 + moved, first(size, part + 1) - first(size, part))
    part = F.explode(F.sequence(F.lit(0), F.lit(max_distance))).alias("part")
    near = F.sequence(F.lit(-max_distance), F.lit(max_distance))
    keys = aliases.select("university", "alias", F.length("alias").alias("size"), part)
    keys = keys.withColumn("segment", cut(F.col("alias"), F.col("size"), F.col("part"), F.lit(0)))
    probes = spellings.select("spelling", F.explode(F.transform(near, lambda d: F.length("spelling") + d)).alias("size"))
    probes = probes.where(F.col("size") >= min_length).select("spelling", "size", part)
    probes = probes.select("*", F.explode(near).alias("moved")).where(first(F.col("size"), F.col("part")) + F.col("moved") >= 0)
    probes = probes.withColumn("segment", cut(F.col("spelling"), F.col("size"), F.col("part"), F.col("moved")))
    pairs = probes.join(broadcast_if_small(keys), ["size", "part", "segment"]).select("spelling", "university", "alias").distinct()
    close = pairs.withColumn("distance", F.levenshtein("spelling", "alias")).where(F.col("distance") <= max_distance)
    best = close.groupBy("spelling", "university").agg(F.min(F.struct("distance", "alias")).alias("best"))
    return best.join(spellings, "spelling").select("spelling", "university", "best.alias", "best.distance", "mentions")
