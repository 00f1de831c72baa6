"""Analyses of institutional output, collaboration, languages, keywords,
journals and research areas.

Conventions shared by every analysis:

* only valid lines count (trimmed ``eid`` is the record prefix plus digits),
  and publications are always counted as distinct ``doc_id``;
* "current line" of a document is the first by ``publications.line_order``;
* affiliation mentions are resolved once per distinct text and joined back;
* shares divide by a total that is computed once and inlined, never by a
  cross join;
* top-k lists rank with a total order so results are deterministic.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bibliolake.functions.text import (
    HOME_COUNTRY,
    author_id,
    author_name,
    normalize_issn,
    split_items,
    strip_quotes,
    tag_country,
    to_int,
    year_int,
)
from bibliolake.operators.graph import pairs_within, weighted_edges
from bibliolake.operators.matching import resolve_texts
from bibliolake.operators.relational import broadcast_if_small, top_k, top_k_per_group, with_total
from bibliolake.plans.journals import issn_index
from bibliolake.plans.publications import (
    author_id_list,
    current_lines,
    explode_authors,
    explode_mentions,
    line_keywords,
    mention_texts,
    valid_lines,
)
from bibliolake.session import stored

# ---------------------------------------------------------------- shared views


def resolved_mentions(lines: DataFrame, compiled: Mapping[str, DataFrame], keep) -> DataFrame:
    """Mentions of ``lines`` (``keep`` columns, ``pos``, ``affiliation``) with
    school, university, city and country resolved per distinct text."""
    mentions = explode_mentions(lines, keep)
    resolved = resolve_texts(mentions.select("affiliation"), "affiliation", compiled)
    return mentions.join(resolved, "affiliation")


def doc_authors(valid: DataFrame) -> DataFrame:
    """Distinct ``(doc_id, author_id)`` over all valid lines."""
    return explode_authors(valid, ["doc_id"]).where(F.col("author_id").isNotNull()).select(
        "doc_id", "author_id"
    ).distinct()


def doc_universities(valid: DataFrame, compiled: Mapping[str, DataFrame]) -> DataFrame:
    """Distinct ``(doc_id, university)`` resolved from all valid lines."""
    m = resolved_mentions(valid, compiled, ["doc_id"])
    return m.where(F.col("university").isNotNull()).select("doc_id", "university").distinct()


def doc_keywords(valid: DataFrame) -> DataFrame:
    """Distinct ``(doc_id, keyword)`` over all valid lines."""
    return valid.select("doc_id", F.explode(line_keywords()).alias("keyword")).distinct()


def doc_languages(valid: DataFrame) -> DataFrame:
    return valid.select("doc_id", F.explode(split_items("language")).alias("language")).distinct()


def current_with_year(valid: DataFrame, columns) -> DataFrame:
    """Current line per document with ``year`` typed; documents without one dropped."""
    cols = list(dict.fromkeys(["year", *columns]))
    cur = current_lines(valid, cols)
    return cur.withColumn("year", year_int("year")).where(F.col("year").isNotNull())


def share_of_year(counts: DataFrame, year_totals: DataFrame) -> DataFrame:
    """Adds ``share`` = publications / the year's total."""
    return counts.join(year_totals, "year").withColumn(
        "share", F.col("publications") / F.col("_year_total")
    ).drop("_year_total")


def journal_lookup(journals: DataFrame) -> DataFrame:
    """Normalised ISSN -> journal, with the journal's ranking columns."""
    index = issn_index(journals).select(
        F.col("issn").alias("issn_norm"), "source_id", F.col("title").alias("journal_title")
    )
    extra = journals.select("source_id", "sjr_best_quartile", "sjr", "h_index", "areas")
    return index.join(extra, "source_id")


# ---------------------------------------------------------------- institutional output


def institution_output(pubs: DataFrame, compiled: Mapping[str, DataFrame], level: str = "university") -> DataFrame:
    """Publications per (resolved ``level``, year)."""
    valid = valid_lines(pubs).withColumn("year", year_int("year")).where(F.col("year").isNotNull())
    m = resolved_mentions(valid, compiled, ["doc_id", "year"])
    return (
        m.where(F.col(level).isNotNull())
        .select(level, "year", "doc_id")
        .distinct()
        .groupBy(level, "year")
        .agg(F.count(F.lit(1)).alias("publications"))
    )


def top_authors(pubs: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` authors with most publications, with first and last year."""
    valid = valid_lines(pubs).withColumn("year", year_int("year"))
    entries = explode_authors(valid, ["doc_id", "year"]).where(F.col("author_id").isNotNull())
    per_author = entries.groupBy("author_id").agg(
        F.min("author_name").alias("author_name"),
        F.count_distinct("doc_id").alias("publications"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
    )
    ranked = top_k(per_author, [F.desc("publications"), F.asc("author_id")], k)
    return ranked.select("rank", "author_id", "author_name", "publications", "first_year", "last_year")


def author_collaboration_edges(pubs: DataFrame) -> DataFrame:
    return weighted_edges(doc_authors(valid_lines(pubs)), "doc_id", "author_id", "author_a", "author_b")


def university_collaboration_edges(pubs: DataFrame, compiled: Mapping[str, DataFrame]) -> DataFrame:
    memberships = doc_universities(valid_lines(pubs), compiled)
    return weighted_edges(memberships, "doc_id", "university", "university_a", "university_b")


def international_collaboration(pubs: DataFrame) -> DataFrame:
    """Per year: publications whose pooled mentions are all domestic, mixed,
    all foreign, or absent; with the share of the year."""
    valid = valid_lines(pubs)
    texts = mention_texts(valid)
    per_line = valid.select(
        "doc_id",
        year_int("year").alias("year"),
        F.size(texts).alias("n"),
        F.size(F.filter(texts, lambda x: tag_country(x).isNotNull())).alias("dom"),
    )
    per_doc = per_line.groupBy("doc_id").agg(F.min("year").alias("year"), F.sum("n").alias("n"), F.sum("dom").alias("dom"))
    kind = (
        F.when(F.col("n") == 0, "none")
        .when(F.col("dom") == F.col("n"), "domestic")
        .when(F.col("dom") == 0, "foreign")
        .otherwise("mixed")
    )
    docs = per_doc.where(F.col("year").isNotNull()).select("year", kind.alias("kind"))
    counts = docs.groupBy("year", "kind").agg(F.count(F.lit(1)).alias("publications"))
    totals = docs.groupBy("year").agg(F.count(F.lit(1)).alias("_year_total"))
    return share_of_year(counts, totals).select("year", "kind", "publications", "share")


def language_distribution(pubs: DataFrame) -> DataFrame:
    """Publications and share per language (multilingual documents count for each)."""
    langs = doc_languages(valid_lines(pubs))
    counts = langs.groupBy("language").agg(F.count(F.lit(1)).alias("publications"))
    total = langs.agg(F.count_distinct("doc_id"))
    return with_total(counts, total).select(
        "language", "publications", (F.col("publications") / F.col("total")).alias("share")
    )


def keyword_trends(pubs: DataFrame, k: int = 10) -> DataFrame:
    """Per year the top ``k`` keywords by publications, with the change from
    the previous calendar year."""
    valid = valid_lines(pubs).withColumn("year", year_int("year")).where(F.col("year").isNotNull())
    kw = valid.select("doc_id", "year", F.explode(line_keywords()).alias("keyword")).distinct()
    counts = kw.groupBy("year", "keyword").agg(F.count(F.lit(1)).alias("publications"))
    prev = counts.select(
        (F.col("year") + 1).alias("year"), "keyword", F.col("publications").alias("_prev")
    )
    with_change = counts.join(prev, ["year", "keyword"], "left").withColumn(
        "change", F.col("publications") - F.coalesce("_prev", F.lit(0))
    )
    ranked = top_k_per_group(
        with_change, ["year"], [F.desc("publications"), F.asc("keyword")], k, spread=F.col("keyword")
    )
    return ranked.select("year", "rank", "keyword", "publications", F.col("change").cast("long"))


def research_area_activity(pubs: DataFrame, journals: DataFrame) -> DataFrame:
    """Publications per journal subject area and year, matched by ISSN."""
    valid = valid_lines(pubs).withColumn("year", year_int("year")).where(F.col("year").isNotNull())
    lines = valid.select("doc_id", "year", normalize_issn("issn").alias("issn_norm")).where(
        F.col("issn_norm").isNotNull()
    ).distinct()
    lookup = broadcast_if_small(journal_lookup(journals).select("issn_norm", "areas"))
    matched = lines.join(lookup, "issn_norm")
    areas = matched.select("doc_id", "year", F.explode(split_items("areas")).alias("area")).distinct()
    return areas.groupBy("area", "year").agg(F.count(F.lit(1)).alias("publications"))


# ---------------------------------------------------------------- current-line analyses


def document_journal_match(pubs: DataFrame, journals: DataFrame) -> DataFrame:
    """Each valid document's journal through the ISSN of its current line."""
    cur = current_lines(valid_lines(pubs), ["issn"])
    cur = cur.withColumn("issn_norm", normalize_issn("issn"))
    lookup = broadcast_if_small(journal_lookup(journals).select("issn_norm", "source_id", "journal_title"))
    return cur.join(lookup, "issn_norm", "left").select("doc_id", "issn", "issn_norm", "source_id", "journal_title")


def open_access_share(pubs: DataFrame) -> DataFrame:
    cur = current_with_year(valid_lines(pubs), ["open_access"])
    labels = split_items("open_access")
    docs = cur.select(
        "doc_id", "year",
        F.explode(F.when(F.size(labels) > 0, labels).otherwise(F.array(F.lit("none")))).alias("label"),
    ).distinct()
    counts = docs.groupBy("year", "label").agg(F.count(F.lit(1)).alias("publications"))
    totals = cur.groupBy("year").agg(F.count(F.lit(1)).alias("_year_total"))
    return share_of_year(counts, totals).select("year", "label", "publications", "share")


def document_type_mix(pubs: DataFrame) -> DataFrame:
    cur = current_with_year(valid_lines(pubs), ["document_type"])
    docs = cur.select("year", F.coalesce(F.trim("document_type"), F.lit("unknown")).alias("document_type"))
    counts = docs.groupBy("year", "document_type").agg(F.count(F.lit(1)).alias("publications"))
    totals = docs.groupBy("year").agg(F.count(F.lit(1)).alias("_year_total"))
    return share_of_year(counts, totals).select("year", "document_type", "publications", "share")


def doc_quartiles(pubs: DataFrame, journals: DataFrame) -> DataFrame:
    """``(doc_id, year, quartile)`` of each document with a year: the best
    quartile of its journal, ``unranked`` when no ranked journal matches."""
    cur = current_with_year(valid_lines(pubs), ["issn"]).withColumn("issn_norm", normalize_issn("issn"))
    lookup = broadcast_if_small(journal_lookup(journals).select("issn_norm", "source_id", "sjr_best_quartile"))
    matched = cur.join(lookup, "issn_norm", "left")
    # A matched journal without a quartile is reported like the ranking's own "-" marker.
    quartile = F.when(F.col("source_id").isNull(), F.lit("unranked")).otherwise(
        F.coalesce(F.trim("sjr_best_quartile"), F.lit("-"))
    )
    return matched.select("doc_id", "year", quartile.alias("quartile"))


def journal_quartile_output(pubs: DataFrame, journals: DataFrame) -> DataFrame:
    docs = doc_quartiles(pubs, journals)
    counts = docs.groupBy("year", "quartile").agg(F.count(F.lit(1)).alias("publications"))
    totals = docs.groupBy("year").agg(F.count(F.lit(1)).alias("_year_total"))
    return share_of_year(counts, totals).select("year", "quartile", "publications", "share")


def top_journals(pubs: DataFrame, journals: DataFrame, k: int = 50) -> DataFrame:
    cur = current_lines(valid_lines(pubs), ["issn"]).withColumn("issn_norm", normalize_issn("issn"))
    lookup = broadcast_if_small(journal_lookup(journals).select("issn_norm", "source_id"))
    per_journal = cur.join(lookup, "issn_norm").groupBy("source_id").agg(F.count(F.lit(1)).alias("publications"))
    ranked = top_k(per_journal, [F.desc("publications"), F.asc("source_id")], k)
    details = journals.select("source_id", "title", "sjr", "h_index")
    return ranked.join(broadcast_if_small(details), "source_id").select(
        "rank", "source_id", "title", "publications", "sjr", "h_index"
    )


def team_sizes(pubs: DataFrame) -> DataFrame:
    """``(doc_id, year, n_authors)`` from each document's current line."""
    cur = current_with_year(valid_lines(pubs), ["author_full_names"])
    return cur.select("doc_id", "year", F.size(F.array_distinct(author_id_list())).cast("int").alias("n_authors"))


def team_size_distribution(pubs: DataFrame) -> DataFrame:
    return team_sizes(pubs).groupBy("year", "n_authors").agg(F.count(F.lit(1)).alias("publications"))


def coauthor_degree(pubs: DataFrame) -> DataFrame:
    """Per author: distinct publications and distinct co-authors."""
    memberships = doc_authors(valid_lines(pubs))
    pubs_per_author = memberships.groupBy("author_id").agg(F.count(F.lit(1)).alias("publications"))
    pairs = pairs_within(memberships, "doc_id", "author_id", "a", "b").select("a", "b").distinct()
    both = pairs.select(F.col("a").alias("author_id")).unionAll(pairs.select(F.col("b").alias("author_id")))
    degree = both.groupBy("author_id").agg(F.count(F.lit(1)).alias("coauthors"))
    return pubs_per_author.join(degree, "author_id", "left").select(
        "author_id", "publications", F.coalesce("coauthors", F.lit(0)).cast("long").alias("coauthors")
    )


# ---------------------------------------------------------------- dictionary quality


def unresolved_affiliations(pubs: DataFrame, compiled: Mapping[str, DataFrame]) -> DataFrame:
    """Mentions and publications of each text that names no known university."""
    per_text = explode_mentions(valid_lines(pubs), ["doc_id"]).groupBy("affiliation").agg(
        F.count(F.lit(1)).alias("mentions"), F.count_distinct("doc_id").alias("publications")
    )
    resolved = resolve_texts(per_text.select("affiliation"), "affiliation", compiled).where(F.col("university").isNull())
    home = F.coalesce(F.col("country") == HOME_COUNTRY, F.lit(False)).alias("tagged_home")
    return per_text.join(resolved, "affiliation").select("affiliation", "mentions", "publications", home, "city")


def dictionary_coverage(pubs: DataFrame, compiled: Mapping[str, DataFrame]) -> DataFrame:
    """Resolved share of mention rows and texts per level, overall and at home."""
    counts = explode_mentions(valid_lines(pubs), []).groupBy("affiliation").agg(F.count(F.lit(1)).alias("n"))
    per_text = counts.join(resolve_texts(counts.select("affiliation"), "affiliation", compiled), "affiliation")
    home = F.col("country") == HOME_COUNTRY
    aggs = []
    for level in ("city", "university", "school", "country"):
        for scope, cond in (("all", F.lit(True)), ("home", home)):
            hit = cond & F.col(level).isNotNull()
            aggs += [
                F.coalesce(F.sum(F.when(cond, F.col("n"))), F.lit(0)).alias(f"{level}|{scope}|mentions"),
                F.coalesce(F.sum(F.when(hit, F.col("n"))), F.lit(0)).alias(f"{level}|{scope}|resolved"),
                F.count(F.when(cond, F.lit(1))).alias(f"{level}|{scope}|distinct_texts"),
                F.count(F.when(hit, F.lit(1))).alias(f"{level}|{scope}|resolved_texts"),
            ]
    wide = per_text.agg(*aggs)
    rows = []
    for level in ("city", "university", "school", "country"):
        for scope in ("all", "home"):
            p = f"{level}|{scope}|"
            rows.append(
                F.struct(
                    F.lit(level).alias("level"),
                    F.lit(scope).alias("scope"),
                    F.col(f"`{p}mentions`").cast("long").alias("mentions"),
                    F.col(f"`{p}resolved`").cast("long").alias("resolved"),
                    F.col(f"`{p}distinct_texts`").cast("long").alias("distinct_texts"),
                    F.col(f"`{p}resolved_texts`").cast("long").alias("resolved_texts"),
                )
            )
    out = wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
    return out.withColumn(
        "ratio", F.when(F.col("mentions") > 0, F.col("resolved") / F.col("mentions"))
    )


# ---------------------------------------------------------------- record quality


def duplicate_eid_report(pubs: DataFrame, export_columns) -> DataFrame:
    """Documents with more than one valid line: exact repeats versus changed re-exports."""
    from bibliolake.operators.keys import line_hashes

    valid = valid_lines(pubs)
    h1, h2 = line_hashes(valid, export_columns)
    lines = valid.select(
        "doc_id", "ingested_at", F.struct(h1.alias("a"), h2.alias("b")).alias("_v"),
        F.coalesce("cited_by", F.lit("\u0000null")).alias("_cited"),
    )
    per_doc = lines.groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("_v").alias("distinct_versions"),
        (F.count_distinct("_cited") > 1).alias("cited_by_changed"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
    )
    return per_doc.where(F.col("lines") > 1).select(
        "doc_id", "lines", "distinct_versions",
        (F.col("lines") - F.col("distinct_versions")).alias("exact_repeats"),
        "cited_by_changed", "first_ingested_at", "last_ingested_at",
    )


def author_name_variants(pubs: DataFrame) -> DataFrame:
    """Author ids seen under two or more spellings, with each spelling's count."""
    entries = explode_authors(pubs, []).where(F.col("author_id").isNotNull())
    pairs = entries.groupBy("author_id", "author_name").agg(F.count(F.lit(1)).alias("occurrences"))
    spellings = pairs.groupBy("author_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2)
    return pairs.join(spellings, "author_id", "left_semi")


def keyword_cooccurrence(pubs: DataFrame, min_docs: int = 2) -> DataFrame:
    kw = doc_keywords(valid_lines(pubs))
    edges = weighted_edges(kw, "doc_id", "keyword", "keyword_a", "keyword_b", "publications")
    return edges.where(F.col("publications") >= min_docs)


# ---------------------------------------------------------------- per-document views


def publication_wide_view(pubs: DataFrame, compiled: Mapping[str, DataFrame], journals: DataFrame) -> DataFrame:
    """One dashboard row per document from its current line."""
    cur = current_lines(valid_lines(pubs), ["year", "title", "language", "issn", "affiliations", "author_full_names"])
    texts = mention_texts(cur)
    base = cur.select(
        "doc_id",
        year_int("year").alias("year"),
        "title",
        "language",
        normalize_issn("issn").alias("issn_norm"),
        F.array_distinct(author_id_list()).alias("author_ids"),
        F.size(texts).cast("int").alias("n_affiliations"),
        F.exists(texts, lambda x: tag_country(x).isNotNull()).alias("home"),
    )
    m = resolved_mentions(cur, compiled, ["doc_id"])
    unis = m.where(F.col("university").isNotNull()).groupBy("doc_id").agg(
        F.array_sort(F.collect_set("university")).alias("universities")
    )
    lookup = broadcast_if_small(journal_lookup(journals).select("issn_norm", "source_id", "journal_title"))
    return (
        base.join(lookup, "issn_norm", "left")
        .join(unis, "doc_id", "left")
        .select(
            "doc_id", "year", "title", "source_id", "journal_title", "language",
            F.coalesce("universities", F.array().cast("array<string>")).alias("universities"),
            "author_ids", "n_affiliations", "home",
        )
    )


def language_by_university(pubs: DataFrame, compiled: Mapping[str, DataFrame]) -> DataFrame:
    valid = valid_lines(pubs)
    unis = doc_universities(valid, compiled)
    langs = doc_languages(valid)
    return unis.join(langs, "doc_id").groupBy("university", "language").agg(F.count(F.lit(1)).alias("publications"))


def university_international_share(pubs: DataFrame, compiled: Mapping[str, DataFrame]) -> DataFrame:
    valid = valid_lines(pubs)
    texts = mention_texts(valid)
    foreign = valid.select("doc_id", F.exists(texts, lambda x: tag_country(x).isNull()).alias("f")).groupBy(
        "doc_id"
    ).agg(F.max("f").alias("has_foreign"))
    unis = doc_universities(valid, compiled)
    per_uni = unis.join(foreign, "doc_id").groupBy("university").agg(
        F.count(F.lit(1)).alias("publications"),
        F.count(F.when(F.col("has_foreign"), F.lit(1))).alias("with_foreign"),
    )
    return per_uni.withColumn("share", F.col("with_foreign") / F.col("publications"))


def publication_affiliation_lists(pubs: DataFrame, dimension: DataFrame) -> DataFrame:
    """Per document, the affiliate ids of its current line's mentions in order."""
    cur = current_lines(valid_lines(pubs), ["affiliations"])
    mentions = explode_mentions(cur, ["doc_id"]).join(dimension.select("affiliation", "affiliate_id"), "affiliation")
    lists = mentions.groupBy("doc_id").agg(
        F.array_sort(F.collect_list(F.struct("pos", "affiliate_id"))).alias("_items")
    )
    out = cur.select("doc_id").join(lists, "doc_id", "left").select(
        "doc_id",
        F.coalesce(F.transform("_items", lambda x: x["affiliate_id"]), F.array().cast("array<bigint>")).alias(
            "affiliate_ids"
        ),
    )
    return out.withColumn("n_affiliations", F.size("affiliate_ids").cast("int"))


def publication_author_lists(pubs: DataFrame) -> DataFrame:
    """Per document, aligned author ids and names from its current line."""
    cur = current_lines(valid_lines(pubs), ["author_full_names"])
    entries = F.transform(F.split(F.coalesce("author_full_names", F.lit("")), ";"), lambda x: F.trim(x))
    with_id = F.filter(entries, lambda e: author_id(e).isNotNull())
    return cur.select(
        "doc_id",
        F.transform(with_id, lambda e: author_id(e)).alias("author_ids"),
        F.transform(with_id, lambda e: author_name(e)).alias("author_names"),
        F.size(with_id).cast("int").alias("n_authors"),
    )


# ---------------------------------------------------------------- citations


def h_indexes(docs: DataFrame, key: str) -> DataFrame:
    """Per ``key``: publications, citations and h-index of rows ``(key, cited)``.

    The h-index comes from a histogram of citation counts (one row per
    distinct count), so the documents of a large group are reduced map-side
    rather than sorted in one task: with C(c) the number of documents cited
    at least c times, h = max over counts c of min(c, C(c)).
    """
    histogram = docs.groupBy(key, "cited").agg(F.count(F.lit(1)).alias("n"))
    at_least = Window.partitionBy(key).orderBy(F.desc("cited")).rowsBetween(Window.unboundedPreceding, 0)
    steps = histogram.withColumn("_c", F.sum("n").over(at_least))
    return steps.groupBy(key).agg(
        F.sum("n").alias("publications"),
        F.sum(F.col("n") * F.col("cited")).alias("citations"),
        F.max(F.least(F.col("cited"), F.col("_c"))).cast("int").alias("h_index"),
    )


def author_h_index(pubs: DataFrame) -> DataFrame:
    """Per author: publications, total citations and h-index, citations being
    the digits-only ``cited_by`` of each document's current line (else 0)."""
    valid = valid_lines(pubs)
    cited = F.greatest(F.coalesce(F.col("cited_by").try_cast("long"), F.lit(0)), F.lit(0))
    docs = current_lines(valid, ["cited_by"]).select("doc_id", cited.alias("cited"))
    return h_indexes(doc_authors(valid).join(docs, "doc_id"), "author_id")


def institution_citation_impact(pubs: DataFrame, compiled: Mapping[str, DataFrame]) -> DataFrame:
    """Citations of each university's publications against what publications
    of the same years receive on average.

    A document has the highest citation count and the smallest year of its
    lines, and counts in full for each of its universities."""
    valid = valid_lines(pubs)
    docs = valid.groupBy("doc_id").agg(
        F.min(year_int("year")).alias("year"), F.coalesce(F.max(to_int(F.trim("cited_by"), "bigint")), F.lit(0)).alias("cited")
    ).where("year is not null")
    docs = stored(docs)
    expected = docs.groupBy("year").agg(F.avg("cited").alias("expected"))
    rows = doc_universities(valid, compiled).join(docs, "doc_id")
    years = rows.groupBy("university", "year").agg(F.count(F.lit(1)).alias("n")).join(F.broadcast(expected), "year")
    norm = years.groupBy("university").agg(F.sum(F.col("n") * F.col("expected")).alias("expected_citations"))
    relative = F.when(F.col("expected_citations") > 0, F.col("citations") / F.col("expected_citations"))
    return h_indexes(rows, "university").join(norm, "university").select(
        "university", "publications", "citations", "expected_citations", relative.alias("relative_impact"), "h_index"
    )


# ---------------------------------------------------------------- profiles of institutions


def institution_output_by_quartile(pubs: DataFrame, compiled: Mapping[str, DataFrame], journals: DataFrame) -> DataFrame:
    """Publications per university, year and best quartile of the journal."""
    rows = doc_universities(valid_lines(pubs), compiled).join(doc_quartiles(pubs, journals), "doc_id")
    return rows.groupBy("university", "year", "quartile").agg(F.count(F.lit(1)).alias("publications"))


def university_specialisation(pubs: DataFrame, compiled: Mapping[str, DataFrame], journals: DataFrame) -> DataFrame:
    """Each subject area's share of a university's publications, against its
    share of all publications. Documents without an area are left out."""
    valid = valid_lines(pubs)
    issns = valid.select("doc_id", normalize_issn("issn").alias("issn_norm")).where("issn_norm is not null").distinct()
    lookup = broadcast_if_small(journal_lookup(journals).select("issn_norm", "areas"))
    areas = issns.join(lookup, "issn_norm").select("doc_id", F.explode(split_items("areas")).alias("area")).distinct()
    docs = stored(areas.groupBy("doc_id").agg(F.collect_set("area").alias("areas")))
    everywhere = docs.select(F.explode("areas").alias("area")).groupBy("area").agg(F.count(F.lit(1)).alias("_of_area"))
    everywhere = with_total(everywhere, docs.agg(F.count(F.lit(1)))).withColumn("_usual", F.col("_of_area") / F.col("total"))
    rows = stored(doc_universities(valid, compiled).join(docs, "doc_id"))
    sizes = rows.groupBy("university").agg(F.count(F.lit(1)).alias("_size"))
    counts = rows.select("university", F.explode("areas").alias("area")).groupBy("university", "area")
    counts = counts.agg(F.count(F.lit(1)).alias("publications")).join(sizes, "university").join(everywhere, "area")
    share = F.col("publications") / F.col("_size")
    return counts.select(
        "university", "area", "publications", share.alias("share"), (share / F.col("_usual")).alias("specialisation")
    )


def partner_countries(pubs: DataFrame, journals_raw: DataFrame) -> DataFrame:
    """Per year, publications that home institutions share with each foreign country.

    A foreign mention names the country that stands after its last comma, if
    the journal ranking knows it."""
    valid = valid_lines(pubs)
    names = journals_raw.select(F.trim("country").alias("country")).where("country != ''")
    names = names.groupBy(F.lower("country").alias("_name")).agg(F.min("country").alias("country"))
    texts = mention_texts(valid)
    last = lambda x: F.lower(F.trim(F.regexp_replace(F.substring_index(x, ",", -1), r"[.\s]+$", "")))
    lines = valid.select(
        "doc_id",
        year_int("year").alias("year"),
        F.exists(texts, lambda x: tag_country(x).isNotNull()).alias("home"),
        F.array_distinct(F.transform(F.filter(texts, lambda x: tag_country(x).isNull()), last)).alias("abroad"),
    )
    home = stored(lines.groupBy("doc_id").agg(F.min("year").alias("year"), F.max("home").alias("home")).where("home and year is not null"))
    abroad = lines.select("doc_id", F.explode("abroad").alias("_name")).join(broadcast_if_small(names), "_name")
    shared = abroad.select("doc_id", "country").distinct().join(home, "doc_id")
    counts = shared.groupBy("country", "year").agg(F.count(F.lit(1)).alias("publications"))
    totals = home.groupBy("year").agg(F.count(F.lit(1)).alias("_year_total"))
    return share_of_year(counts, totals).select("country", "year", "publications", "share")


def keyword_emergence(pubs: DataFrame, window: int = 5, k: int = 10) -> DataFrame:
    """Per year the ``k`` keywords whose yearly publications grew fastest.

    Growth is the slope of the least-squares line through the counts of the
    last ``window`` years. Its numerator is a sum of whole numbers, so equal
    growth is exactly equal."""
    valid = valid_lines(pubs).withColumn("year", year_int("year")).where(F.col("year").isNotNull())
    counts = valid.select("doc_id", "year", F.explode(line_keywords()).alias("keyword")).distinct()
    counts = counts.groupBy("year", "keyword").agg(F.count(F.lit(1)).alias("n"))
    first_year = valid.agg(F.min("year")).first()[0]
    # The count of a year weighs in the windows that end in it and in the years after it.
    ends = counts.select("keyword", "year", "n", F.explode(F.sequence(F.lit(0), F.lit(window - 1))).alias("_ago"))
    slopes = ends.groupBy((F.col("year") + F.col("_ago")).alias("year"), "keyword").agg(
        F.sum(F.when(F.col("_ago") == 0, F.col("n"))).alias("publications"),
        F.sum(F.col("n") * (window - 1 - 2 * F.col("_ago"))).alias("_rise"),
    )
    slopes = slopes.where((F.col("publications") > 0) & (F.col("_rise") > 0) & (F.col("year") - window + 1 >= F.lit(first_year).cast("int")))
    grown = slopes.withColumn("growth", F.col("_rise") / F.lit(window * (window**2 - 1) / 6))
    ranked = top_k_per_group(grown, ["year"], [F.desc("_rise"), F.asc("keyword")], k, spread=F.col("keyword"))
    return ranked.select("year", "rank", "keyword", "publications", "growth")


# ---------------------------------------------------------------- authors and their affiliations


def author_affiliations(pubs: DataFrame, compiled: Mapping[str, DataFrame]) -> DataFrame:
    """Each author's affiliations on each document, resolved.

    The n-th author entry belongs to the n-th printed affiliation; a line
    whose two lists differ in length says nothing about who is where."""
    names, places = F.split("author_full_names", ";"), F.split("authors_with_affiliations", ";")
    lines = valid_lines(pubs).where(F.size(names) == F.size(places))
    entries = lines.select("doc_id", F.explode(F.arrays_zip(names.alias("name"), places.alias("place"))).alias("x"))
    text = F.trim(strip_quotes(F.regexp_extract("x.place", r"(?s)^[^,]*,(.*)$", 1)))
    links = entries.select("doc_id", author_id(F.trim("x.name")).alias("author_id"), text.alias("affiliation"))
    links = stored(links.where("author_id is not null and affiliation != ''").distinct())
    resolved = resolve_texts(links.select("affiliation"), "affiliation", compiled)
    return links.join(resolved, "affiliation").select(
        "doc_id", "author_id", "affiliation", "school", "university", "city", "country"
    )
