"""Resolving free-text affiliations to city, university, school and country.

City and university use a substring rule: the entry with the lowest
priority having an alias whose lower-cased form occurs anywhere in the
normalised text. Instead of testing every alias against every text (a
nested-loop join), each text is exploded into its distinct 1-, 2- and
3-character grams plus the empty gram, and equi-joined to aliases keyed by
their first three characters (fewer for short aliases, empty for an empty
alias). Every alias that occurs in a text shares such a gram with it, so the
join finds all candidates exactly; ``contains`` then confirms each one and a
``min(priority)`` aggregate keeps the winner, whose name comes from the
entry table. The alias table
is broadcast only when its row count is within ``BROADCAST_ALIAS_LIMIT``;
beyond that the same equi-join runs as a shuffle join.

School matching is scoped: candidates are the school entries whose city and
university equal the resolved ones ignoring case (an equi-join on the
lower-cased scope), and an alias matches when it appears bounded by spaces
in the comma-normalised text.

``resolve_whole_words`` is the stricter alternative for all three levels:
aliases count as whole words only, and the longest one wins.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bibliolake.functions.text import normalize_commas, normalize_text, tag_country
from bibliolake.operators.dictionaries import NAME_COLUMNS, SCOPE_COLUMNS, compile_kind
from bibliolake.operators.relational import broadcast_if_small

# Largest alias table shipped to every executor; beyond it the lookup shuffles.
BROADCAST_ALIAS_LIMIT = 1_000_000
# Length of the key taken from the front of each alias.
GRAM = 3
SUBSTRING_LEVELS = ("city", "university")


def alias_lookup(compiled: DataFrame, level: str, name_col: str | None = None) -> DataFrame:
    """Compiled dictionary as ``(level, priority, name, alias_lc, gram)``."""
    name_col = name_col or NAME_COLUMNS[level]
    alias_lc = F.lower("alias")
    return compiled.select(
        F.lit(level).alias("level"),
        F.col("priority"),
        F.col(name_col).alias("name"),
        alias_lc.alias("alias_lc"),
        F.substring(alias_lc, 1, GRAM).alias("gram"),
    )


def text_grams(norm: Column) -> Column:
    """Distinct substrings of length 1 to ``GRAM`` at every position, plus ``''``
    (as one array; used where a whole column of short texts is probed)."""
    idx = F.sequence(F.lit(1), F.greatest(F.length(norm), F.lit(1)))
    per_pos = F.transform(idx, lambda i: F.array(*[norm.substr(i, F.lit(k)) for k in range(1, GRAM + 1)]))
    return F.array_union(F.array(F.lit("")), F.flatten(per_pos))


def explode_grams(df: DataFrame, norm: str, out: str = "gram") -> DataFrame:
    """One row per (row of ``df``, gram of ``norm``): the 1- to ``GRAM``-character
    substrings starting at every position, and ``''`` once per row.

    Positions come from ``explode(sequence(...))`` and grams from plain
    ``substring`` calls, which Spark compiles to Java code (no lambdas)."""
    n = F.col(norm)
    at = df.select("*", F.explode(F.sequence(F.lit(1), F.greatest(F.length(n), F.lit(1)))).alias("_i"))
    subs = [n.substr(F.col("_i"), F.lit(k)) for k in range(1, GRAM + 1)]
    grams = F.when(F.col("_i") == 1, F.array(F.lit(""), *subs)).otherwise(F.array(*subs))
    return at.select(*df.columns, F.explode(grams).alias(out))


def match_substring(
    texts: DataFrame, text_col: str, lookup: DataFrame, levels=SUBSTRING_LEVELS, small: bool | None = None
) -> DataFrame:
    """Adds one column per level with the winning canonical name (or null).

    ``texts`` should hold distinct values of ``text_col``; the result has one
    row per distinct text, with any other columns of ``texts`` dropped. Grams
    that start no alias are dropped by the inner hash join on the map side;
    the per-text aggregate keeps only the smallest matching priority (a
    fixed-width buffer, so Spark hash-aggregates instead of sorting); names
    are attached afterwards from the bounded entry table. ``small`` says
    whether the lookup may be broadcast; it is counted when not given.
    """
    if small is None:
        small = lookup.count() <= BROADCAST_ALIAS_LIMIT
    norm = texts.select(F.col(text_col).alias("_text"), normalize_text(text_col).alias("_norm")).distinct()
    grams = explode_grams(norm, "_norm")
    joined = grams.join(F.broadcast(lookup) if small else lookup, on="gram", how="inner").where(
        F.col("_norm").contains(F.col("alias_lc"))
    )
    winners = [F.min(F.when(F.col("level") == lv, F.col("priority"))).alias(f"_{lv}_p") for lv in levels]
    hits = joined.groupBy("_text").agg(*winners)
    out = norm.select("_text").join(hits, "_text", "left").withColumnRenamed("_text", text_col)
    entries = lookup.select("level", "priority", "name").distinct()
    for lv in levels:
        names = entries.where(F.col("level") == lv).select(F.col("priority").alias(f"_{lv}_p"), F.col("name").alias(lv))
        out = out.join(F.broadcast(names) if small else names, f"_{lv}_p", "left").drop(f"_{lv}_p")
    return out


def school_lookup(compiled_schools: DataFrame) -> DataFrame:
    return compiled_schools.select(
        F.lower("city").alias("_scope_city"),
        F.lower("university").alias("_scope_uni"),
        F.col("priority").alias("_school_priority"),
        F.col("school").alias("_school"),
        F.concat(F.lit(" "), F.lower("alias"), F.lit(" ")).alias("_padded_alias"),
    )


def match_school(
    resolved: DataFrame, text_col: str, compiled_schools: DataFrame, small: bool | None = None
) -> DataFrame:
    """Adds ``school`` to a table with ``text_col``, ``city`` and ``university``.

    Null unless both city and university are resolved; otherwise the first
    school, in priority order, of that scope (case-insensitive) whose alias
    occurs bounded by spaces in the comma-normalised text.
    """
    keep = resolved.columns
    padded = F.concat(F.lit(" "), normalize_commas(text_col), F.lit(" "))
    left = resolved.select(
        *keep,
        padded.alias("_padded"),
        F.lower("city").alias("_k_city"),
        F.lower("university").alias("_k_uni"),
    )
    lookup = school_lookup(compiled_schools)
    if small is None:
        small = lookup.count() <= BROADCAST_ALIAS_LIMIT
    lookup = F.broadcast(lookup) if small else lookup
    cond = (left["_k_city"] == lookup["_scope_city"]) & (left["_k_uni"] == lookup["_scope_uni"])
    joined = left.join(lookup, cond, "left")
    hit = F.col("_padded").contains(F.col("_padded_alias"))
    best = joined.groupBy(*keep).agg(F.min(F.when(hit, F.col("_school_priority"))).alias("_school_priority"))
    names = compiled_schools.select(F.col("priority").alias("_school_priority"), F.col("school")).distinct()
    return best.join(F.broadcast(names) if small else names, "_school_priority", "left").drop("_school_priority")


def compile_dictionaries(raw: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Compiles whichever of ``city``, ``university``, ``school`` are given."""
    return {kind: compile_kind(df, kind) for kind, df in raw.items()}


def dictionaries_fit(compiled: Mapping[str, DataFrame], limit: int = BROADCAST_ALIAS_LIMIT) -> bool:
    """True when all compiled aliases together are few enough to broadcast
    (one counting job for every dictionary)."""
    if not compiled:
        return True
    total = None
    for df in compiled.values():
        part = df.select(F.lit(1).alias("_one"))
        total = part if total is None else total.unionByName(part)
    return total.count() <= limit


def resolve_texts(texts: DataFrame, text_col: str, compiled: Mapping[str, DataFrame]) -> DataFrame:
    """One row per distinct text with ``school, university, city, country``.

    ``compiled`` maps dictionary kinds to compiled alias tables; a missing
    kind leaves its column null (school needs all three). Country does not
    gate the other levels.
    """
    levels = [lv for lv in SUBSTRING_LEVELS if lv in compiled]
    small = dictionaries_fit(compiled)
    if levels:
        lookup = None
        for lv in levels:
            part = alias_lookup(compiled[lv], lv)
            lookup = part if lookup is None else lookup.unionByName(part)
        out = match_substring(texts, text_col, lookup, levels, small)
    else:
        out = texts.select(text_col).distinct()
    for lv in SUBSTRING_LEVELS:
        if lv not in levels:
            out = out.withColumn(lv, F.lit(None).cast("string"))
    if "school" in compiled and len(levels) == 2:
        out = match_school(out, text_col, compiled["school"], small)
    else:
        out = out.withColumn("school", F.lit(None).cast("string"))
    return out.select(
        text_col, "school", "university", "city", tag_country(text_col).alias("country")
    )


def _whole_word_aliases(dictionary: DataFrame, kind: str) -> DataFrame:
    """Every usable alias of every row: its words between spaces, the first of
    them, and ``rank``, larger for longer aliases and then for earlier rows."""
    words = normalize_text("alias")
    aliases = dictionary.select("entry_no", F.col(NAME_COLUMNS[kind]).alias("name"), *SCOPE_COLUMNS[kind], F.explode("variations").alias("alias"))
    rank = F.shiftleft(F.length(words).cast("long"), 32) - F.col("entry_no")
    return aliases.where(words != "").select(
        "name", *[F.lower(c).alias(f"_{c}") for c in SCOPE_COLUMNS[kind]], rank.alias("rank"),
        F.concat(F.lit(" "), words, F.lit(" ")).alias("padded"), F.substring_index(words, " ", 1).alias("word"),
    )


def resolve_whole_words(texts: DataFrame, text_col: str, raw: Mapping[str, DataFrame]) -> DataFrame:
    """One row per distinct text with ``university``, ``city`` and ``school``.

    An alias matches where its words stand in the text one after the other,
    whatever punctuation and case; it never matches inside a word. The longest
    match wins, ties go to the smallest ``entry_no``. Schools are looked for
    only among those of the resolved university and city. ``raw`` has the
    dictionaries as read, for each of their rows counts with its own list.

    Texts meet aliases by an equality join on the alias's first word."""
    clean = F.concat(F.lit(" "), normalize_text(text_col), F.lit(" "))
    found = texts.select(F.col(text_col).alias("_text"), clean.alias("_clean")).distinct()
    for kind in ("university", "city", "school"):
        aliases = broadcast_if_small(_whole_word_aliases(raw[kind], kind), BROADCAST_ALIAS_LIMIT)
        scope = [f"_{c}" for c in SCOPE_COLUMNS[kind]]
        words = found.select("_text", "_clean", *[F.lower(c[1:]).alias(c) for c in scope], F.explode(F.array_distinct(F.split(F.trim("_clean"), " "))).alias("word"))
        hits = words.join(aliases, ["word", *scope]).where(F.col("_clean").contains(F.col("padded")))
        best = hits.groupBy("_text").agg(F.max_by("name", "rank").alias(kind))
        found = found.join(best, "_text", "left")
    return found.select(F.col("_text").alias(text_col), "university", "city", "school")
