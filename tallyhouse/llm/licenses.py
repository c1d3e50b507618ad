"""The licence of every file in a tree of folders, in built-in functions only.

Headers and licence files are compared with templates by the cosine of sparse TF-IDF vectors. A
term is the rarer, the fewer licences use it, so a name weighs more than the phrase around it and a
file's result does not depend on the rest of the corpus. A file without a notice of its own takes
the licence of the nearest folder above it that has a licence file.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.license_templates import (
    RIGHTS_RESERVED,
    LICENSE_TEMPLATES,
    LicenseTemplate,
)
from tallyhouse.operators.joins import lookup
from tallyhouse.sources.inline import create_inline_table
from tallyhouse.workspace import materialize

UNRECOGNIZED_LICENSE = "NOASSERTION"

# Words that mark a passage as a header, and the usual names of licence files.
LEGAL_KEYWORDS_PATTERN = (
    "(?i)licen[cs]|rights|permission|redistribut|public domain|ed under"
)
LICENSE_FILE_PATTERN = (
    r"(?i)^(licen[cs]e|unlicense|copying)([-_][^.]*(\.\d+)?)?(\.(txt|md|rst|lesser))?$"
)

# A word that no template has, such as an author's name, counts a little against any match.
_UNKNOWN_TERM_IDF = 1.0
_SENTENCE_END_PATTERN = r"\n|(?<=[.!?])\s+(?=\p{Lu})"
_PARAGRAPH_END_PATTERN = r"\n[^\p{L}\p{N}\n]*\n"


def scan_licenses(
    files: DataFrame,
    templates: Sequence[LicenseTemplate] = LICENSE_TEMPLATES,
    *,
    min_similarity: float = 0.7,
    id_column: str = "doc_id",
    path_column: str = "path",
    text_column: str = "text",
) -> DataFrame:
    """Give each file's id and ``path``, its ``license``, and on what ``basis`` it has that.

    A header is any sentence or paragraph with legal words, wherever it stands in however long a
    text. A licence file is also compared as a whole. Of several matches, a grant goes before a
    reservation of rights, then the one with the most matching text, then the last by name.

    ``basis`` is 'header', 'license_file' or 'inherited'. ``license_path`` names the file that
    states the licence, and ``similarity`` is the cosine there. All are null, as is the licence, if
    none applies. ``stated`` lists every licence that the file's own text states.

    A licence file that matches nothing gives 'NOASSERTION', also to the files below it. A null or
    empty text can still inherit, and a null path cannot. Every row gives one result, repeated ones
    too. Null ids are passed on and other columns are ignored.
    """
    path = F.col(path_column)
    text = F.col(text_column)
    is_license_file = F.coalesce(
        F.substring_index(path, "/", -1).rlike(LICENSE_FILE_PATTERN), F.lit(False)
    )
    listed = materialize(
        files.select(
            F.col(id_column).alias("id"),
            path.alias("path"),
            F.regexp_extract(path, "(?s)^.*/", 0).alias("folder"),
            is_license_file.alias("is_license_file"),
            _extract_passages(text, is_license_file).alias("passages"),
        ).withColumn("notice", F.md5(F.array_join("passages", "\0")))
    )
    notices = listed.select("notice", "passages").dropna().dropDuplicates(["notice"])
    findings = materialize(
        _select_best_matches(
            _compute_cosine_similarities(notices, templates), min_similarity
        )
    )
    own = lookup(listed.drop("passages"), findings, "notice")
    own = materialize(own.withColumn("own", _declared_license()).drop("notice", "best"))

    inherited = materialize(_resolve_inherited_licenses(own))
    basis = F.expr(
        "CASE WHEN is_license_file THEN 'license_file' WHEN own IS NOT NULL THEN 'header'"
        " WHEN inherited IS NOT NULL THEN 'inherited' END"
    )
    applies = F.coalesce("own", "inherited")
    return lookup(own, inherited, "folder").select(
        F.col("id").alias(id_column),
        "path",
        applies["license"].alias("license"),
        basis.alias("basis"),
        applies["path"].alias("license_path"),
        applies["similarity"].alias("similarity"),
        F.coalesce("stated", F.array()).alias("stated"),
    )


def _extract_passages(text: Column, is_license_file: Column) -> Column:
    """List the parts of a text that are compared with the templates. For most it is null."""
    parts = F.concat(
        F.split(text, _SENTENCE_END_PATTERN), F.split(text, _PARAGRAPH_END_PATTERN)
    )
    headers = F.array_distinct(
        F.filter(parts, lambda part: part.rlike(LEGAL_KEYWORDS_PATTERN))
    )
    with_whole = F.array_union(headers, F.array(text))
    return F.when(is_license_file, with_whole).when(
        text.rlike(LEGAL_KEYWORDS_PATTERN), headers
    )


def _count_terms(passages: DataFrame, *keys: str) -> DataFrame:
    """Count the words and numbers in ``text``, so that 'Licence v3.0' equals 'license 3'."""
    plain = F.replace(F.lower("text"), F.lit("licenc"), F.lit("licens"))
    plain = F.regexp_replace(plain, r"v\.? ?(?=\d)|(?<=\d)\.0\b", " ")
    term = F.explode(F.regexp_extract_all(plain, F.lit(r"\p{L}+|\d+(?:\.\d+)?"), 0))
    counts = passages.select(*keys, term.alias("term")).groupBy(*keys, "term").count()
    return counts.select(*keys, "term", (1 + F.ln("count")).alias("frequency"))


def _normalized_tfidf(rarity: Column, *keys: str) -> Column:
    weight = F.col("frequency") * rarity
    return weight / F.sqrt(F.sum(weight * weight).over(Window.partitionBy(*keys)))


def _compute_cosine_similarities(
    notices: DataFrame, templates: Sequence[LicenseTemplate]
) -> DataFrame:
    """Give the cosine of each passage with each template that shares a term with it."""
    numbered = [(number, *template) for number, template in enumerate(templates)]
    listed = create_inline_table(
        notices.sparkSession, "template int, license string, text string", numbered
    )
    licenses = len({template.license for template in templates})
    users = F.size(F.collect_set("license").over(Window.partitionBy("term")))
    # These derive from a list in the caller's memory, whatever the size of the corpus.
    postings = materialize(
        _count_terms(listed, "template", "license")
        .withColumn("rarity", F.ln(1 + licenses / users))
        .withColumn("template_weight", _normalized_tfidf(F.col("rarity"), "template"))
    )
    rarities = F.broadcast(postings.select("term", "rarity").distinct())

    passages = notices.select(
        "notice", F.posexplode("passages").alias("passage", "text")
    )
    weight = _normalized_tfidf(
        F.coalesce("rarity", F.lit(_UNKNOWN_TERM_IDF)), "notice", "passage"
    )
    return (
        _count_terms(passages, "notice", "passage")
        .join(rarities, "term", "left")
        .select("notice", "passage", "term", weight.alias("weight"))
        .join(F.broadcast(postings), "term")
        .groupBy("notice", "passage", "template", "license")
        .agg(
            F.round(F.sum(F.col("weight") * F.col("template_weight")), 9).alias(
                "similarity"
            ),
            F.round(F.sum("rarity"), 6).alias("evidence"),
        )
    )


def _select_best_matches(similarities: DataFrame, min_similarity: float) -> DataFrame:
    """Take each passage for its nearest template, and choose the ``best`` of a file's passages."""
    nearest = (
        similarities.where(F.col("similarity") >= min_similarity)
        .groupBy("notice", "passage")
        .agg(F.max(F.struct("similarity", "evidence", "license")).alias("nearest"))
        .select("notice", "nearest.*")
    )
    grants = (F.col("license") != RIGHTS_RESERVED).alias("grants")
    return nearest.groupBy("notice").agg(
        F.max(F.struct(grants, "evidence", "license", "similarity")).alias("best"),
        F.sort_array(F.collect_set("license")).alias("stated"),
    )


def _declared_license() -> Column:
    unrecognized = F.expr(
        f"struct(false AS grants, 0d AS evidence, '{UNRECOGNIZED_LICENSE}' AS license,"
        " double(NULL) AS similarity)"
    )
    found = F.coalesce("best", F.when(F.col("is_license_file"), unrecognized))
    return found.withField("path", F.col("path"))


def _resolve_inherited_licenses(files: DataFrame) -> DataFrame:
    """Give each ``folder`` the licence ``inherited`` from the nearest file in or above it."""
    licensed = (
        files.where("is_license_file")
        .groupBy(F.col("folder").alias("ancestor"))
        .agg(F.max("own").alias("inherited"))
    )
    ancestors = (
        "transform(sequence(0, regexp_count(folder, '/')),"
        " depth -> if(depth = 0, '', concat(substring_index(folder, '/', depth), '/')))"
    )
    folders = materialize(files.select("folder").dropna().distinct())
    lineages = folders.withColumn("ancestor", F.explode(F.expr(ancestors)))
    above = lookup(lineages, materialize(licensed), "ancestor", "inner")
    return above.groupBy("folder").agg(
        F.max_by("inherited", F.length("ancestor")).alias("inherited")
    )
