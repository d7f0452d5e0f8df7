"""Detect each file's licence from its own text or its nearest ancestor directory. Uses only built-in expressions.

File *passages* are compared with licence templates by the cosine similarity of their sparse TF-IDF vectors. A header
can appear anywhere in a file, so every line and paragraph is a passage, as is the full text of a licence file.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.llm.documents import select_with_key, unpack_row, pack_row
from tillhouse.llm.expressions import indices, let, extract_terms
from tillhouse.llm.license_notices import EXTENDED_BY, NOTICES, ALL_RIGHTS_RESERVED
from tillhouse.operators.joins import lookup_join
from tillhouse.storage.scratch import materialize

MAX_TEMPLATE_CHARS = 5_000_000
"""Limit on the total template length, which bounds the size of the broadcast template vectors."""

CLEAR_COSINE = 0.9
"""Minimum similarity for a high-confidence match: the template text itself, not just a mention of its licence."""

_FILE_KEY = ("path", "version")
_LICENSE_FILE_PATTERN = r"(?i)(^|/)((un)?licen[sc]es?|copying|copyright)([-._][^/]*)?$"
_FILE_COUNT_SENTINEL = ""
"""Sentinel term that never occurs in text. It is added to every file to count the files without an extra scan."""


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = NOTICES,
    min_cosine: float = 0.7,
) -> DataFrame:
    """Return every row of ``files`` (``path``, ``text``) with its text replaced by the applicable licence.

    ``templates`` are (licence name, text) pairs. The result adds ``declared_license``, from the template most similar
    to any passage of the file, if that ``license_score`` reaches ``min_cosine``; ``license``, the declared licence or
    else that of the licence file (LICENSE, COPYING, etc.) in the nearest directory at or above the file; and
    ``license_path``, the file that declares it. Ties are broken by licence name, then path, in ascending order.

    Licence files often append the licences of bundled code, so they use the first high-confidence match instead of the
    most similar one. Any other high-confidence matches in a file are listed in ``other_licenses``.

    A null or empty text declares no licence but still inherits one. A null path neither inherits nor propagates a
    licence. Duplicate rows are all returned, and each counts towards the document frequencies.
    """
    if sum(len(text) for _, text in templates) > MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"the templates may have {MAX_TEMPLATE_CHARS} characters at most"
        )
    idf_table = _compute_idf_table(files)
    declared = _detect_declared_licenses(
        files, idf_table, _build_template_vectors(idf_table, templates), min_cosine
    )
    rows = materialize(
        select_with_key(
            files,
            pack_row(emptied="text"),
            _directory_parts(F.col("path")).alias("directory"),
            key=_FILE_KEY,
        )
    )
    inherited = _resolve_inherited_licenses(
        rows.select("directory").dropna().distinct(), declared
    )
    rows = lookup_join(
        lookup_join(rows, declared, _FILE_KEY, nulls_match=True), inherited, "directory"
    )
    return unpack_row(
        rows,
        declared_license=F.col("license"),
        license_score=F.col("cosine"),
        license=F.coalesce("license", "nearest.license"),
        license_path=F.when(F.col("license").isNotNull(), F.col("path")).otherwise(
            F.col("nearest.path")
        ),
        other_licenses=F.coalesce("others", F.array()),
    ).drop("text")


def _count_template_terms(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    names, texts = (
        F.lit([template[i] for template in templates]).cast("array<string>")
        for i in (0, 1)
    )
    rows = spark.range(1).select(
        F.posexplode(F.arrays_zip(names.alias("license"), texts.alias("text")))
    )
    terms = rows.select(
        F.col("pos").alias("template"),
        "col.license",
        F.explode(extract_terms("col.text")).alias("term"),
    )
    return materialize(terms.groupBy("template", "license", "term").count().coalesce(1))


def _compute_idf_table(files: DataFrame) -> DataFrame:
    """Return one row per term with its ``idf`` and document frequency (``files``). Too large to collect."""
    distinct_terms = F.array_append(
        F.array_distinct(extract_terms("text")), _FILE_COUNT_SENTINEL
    )
    frequencies = files.select(F.explode_outer(distinct_terms).alias("term")).groupBy(
        "term"
    )
    frequencies = materialize(frequencies.agg(F.count("*").alias("files")))
    return frequencies.withColumn("idf", _idf(F.col("files"), _file_count(frequencies)))


def _file_count(frequencies: DataFrame) -> int:
    return sum(
        row.files
        for row in frequencies.filter(F.col("term") == _FILE_COUNT_SENTINEL).collect()
    )


def _build_template_vectors(
    idf_table: DataFrame, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Return one row per template and term, with its corpus-wide ``idf`` and L2-normalized TF-IDF ``weight``."""
    terms = _count_template_terms(idf_table.sparkSession, templates)
    known_terms = idf_table.join(F.broadcast(terms), "term", "left_semi")
    idf = F.coalesce("idf", _idf(F.lit(0), _file_count(idf_table)))
    terms_with_idf = terms.join(F.broadcast(known_terms), "term", "left").withColumn(
        "idf", idf
    )
    weight = _weight(F.col("count"))
    norm = F.sqrt(F.sum(weight**2).over(Window.partitionBy("template")))
    return materialize(terms_with_idf.withColumn("weight", weight / norm).coalesce(1))


def _idf(doc_frequency: Column, total_files: int) -> Column:
    return 1 + F.log((total_files + 1) / (doc_frequency + 1))


def _weight(term_count: Column) -> Column:
    return (1 + F.log(term_count)) * F.col("idf")


def _select_prefilter_terms(vectors: DataFrame, min_cosine: float) -> list[str]:
    """Return terms of which any match must contain one; the more common terms alone cannot reach ``min_cosine``."""
    most_common_first = Window.partitionBy("template").orderBy("idf", "term")
    cosine_upper_bound = F.sqrt(F.sum(F.col("weight") ** 2).over(most_common_first))
    prefilter_terms = vectors.withColumn("reachable", cosine_upper_bound).filter(
        F.col("reachable") >= min_cosine - 1e-9
    )
    return [term for (term,) in prefilter_terms.select("term").distinct().collect()]


def _find_candidate_passages(files: DataFrame, prefilter_terms: list[str]) -> DataFrame:
    """Return the passages that contain a prefilter term, each with all its ``terms``.

    ``place`` orders the passages within a file, and is null for the full text of a licence file.
    """

    def has_prefilter_term(terms: Column) -> Column:
        return F.exists(terms, lambda term: term.isin(prefilter_terms))

    def with_position(terms: Column, position: Column) -> Column:
        return F.struct(terms.alias("terms"), position.alias("place"))

    # A line without letters or digits, such as a bare comment marker, separates paragraphs.
    paragraphs = F.split("text", r"\n[^\p{L}\p{N}\n]*+\n")
    segments = F.flatten(
        F.transform(
            paragraphs,
            lambda paragraph: F.array_prepend(F.split(paragraph, "\n"), paragraph),
        )
    )
    passages = F.filter(
        F.transform(F.array_distinct(segments), lambda passage: extract_terms(passage)),
        has_prefilter_term,
    )
    full_text_passage = F.when(
        F.col("path").rlike(_LICENSE_FILE_PATTERN),
        with_position(extract_terms("text"), F.lit(None)),
    )
    candidates = F.when(
        has_prefilter_term(extract_terms("text")),
        F.concat(F.transform(passages, with_position), F.array(full_text_passage)),
    )
    rows = (
        select_with_key(files, "text", key=_FILE_KEY)
        .select(*_FILE_KEY, F.inline_outer(candidates))
        .filter("terms IS NOT NULL")
    )
    return materialize(rows.withColumn("passage", F.xxhash64("terms")))


def _detect_declared_licenses(
    files: DataFrame, idf_table: DataFrame, vectors: DataFrame, min_cosine: float
) -> DataFrame:
    """Return the key, ``license``, ``cosine`` and ``others`` of each file that declares a licence."""
    passages = _find_candidate_passages(
        files, _select_prefilter_terms(vectors, min_cosine)
    )

    # Deduplicate passages so that a notice shared by many files is scored only once.
    terms = (
        passages.select("passage", "terms")
        .distinct()
        .withColumn("term", F.explode("terms"))
    )
    term_counts = lookup_join(
        terms.groupBy("passage", "term").count(),
        idf_table.select("term", "idf"),
        "term",
        "inner",
    )
    # Terms missing from every template contribute only to the norm, each with its own weight.
    weight = _weight(F.col("count"))
    norm = F.sqrt(F.sum(weight**2).over(Window.partitionBy("passage")))
    similarities = (
        term_counts.select("passage", "term", (weight / norm).alias("share"))
        .join(
            F.broadcast(vectors.select("term", "template", "license", "weight")), "term"
        )
        .groupBy("passage", "template", "license")
        .agg(F.round(F.expr("sum(share * weight)"), 9).alias("cosine"))
        .filter(F.col("cosine") >= min_cosine)
    )

    sort_key = F.struct(
        (F.col("license") == ALL_RIGHTS_RESERVED).alias("grants_nothing"),
        (-F.col("cosine")).alias("lack"),
        "license",
    )
    matches = similarities.groupBy("passage").agg(F.min(sort_key).alias("best"))
    return materialize(
        _select_license_per_file(
            lookup_join(passages, matches, "passage", "inner").select(
                *_FILE_KEY, "place", "best.*"
            )
        )
    )


def _select_license_per_file(matches: DataFrame) -> DataFrame:
    """Aggregate the best match of each passage into one row per file, collecting only one entry per licence."""
    # A full-text passage combines words that are far apart, so it is never a high-confidence match.
    is_confident = (-F.col("lack") >= CLEAR_COSINE) & F.col("place").isNotNull()
    position_rank = F.when(
        is_confident & F.col("path").rlike(_LICENSE_FILE_PATTERN), F.col("place")
    ).otherwise(math.inf)
    sort_key = F.struct(
        "grants_nothing",
        position_rank.alias("turn"),
        "lack",
        "license",
        is_confident.alias("is_clear"),
    )
    by_license = matches.groupBy(*_FILE_KEY, "license").agg(
        F.min(sort_key).alias("match")
    )
    by_file = by_license.groupBy(*_FILE_KEY).agg(
        F.sort_array(F.collect_list("match")).alias("found")
    )

    def resolve_extended_license(name: Column) -> Column:
        extended_name = F.map_from_arrays(
            F.lit(list(EXTENDED_BY)), F.lit(list(EXTENDED_BY.values()))
        )[name]
        return F.when(
            F.array_contains("found.license", extended_name), extended_name
        ).otherwise(name)

    best_match = F.col("found")[0]
    confident_licenses = F.transform(
        F.filter("found", lambda match: match.is_clear & ~match.grants_nothing).license,
        resolve_extended_license,
    )
    selected = by_file.withColumns(
        {
            "license": resolve_extended_license(best_match.license),
            "cosine": -best_match.lack,
        }
    )
    return selected.select(
        *_FILE_KEY,
        "license",
        "cosine",
        F.array_except(confident_licenses, F.array("license")).alias("others"),
    )


def _directory_parts(path: Column) -> Column:
    """Return the directory components of a file path, or null for a null path."""
    return let(
        F.split(path, "/"),
        lambda parts: F.array_remove(F.slice(parts, 1, F.size(parts) - 1), ""),
    )


def _resolve_inherited_licenses(
    directories: DataFrame, declared: DataFrame
) -> DataFrame:
    """Return the licence and path of the ``nearest`` licence file at or above each ``directory`` that has one."""
    directory = _directory_parts(F.col("path"))
    license_info = F.struct((-F.col("cosine")).alias("lack"), "license", "path")
    licenses_by_directory = declared.filter(
        F.col("path").rlike(_LICENSE_FILE_PATTERN)
    ).groupBy(directory.alias("ancestor"))
    ancestors = directories.withColumn(
        "depth", F.explode(indices(F.size("directory") + 1))
    )
    ancestors = ancestors.withColumn(
        "ancestor", F.slice("directory", 1, F.col("depth"))
    )
    matches = lookup_join(
        ancestors,
        licenses_by_directory.agg(F.min(license_info).alias("grant")),
        "ancestor",
        "inner",
    )
    return matches.groupBy("directory").agg(F.max_by("grant", "depth").alias("nearest"))
