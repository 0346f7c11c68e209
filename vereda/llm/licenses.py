"""Detect the licence of every file in a directory tree, using only DataFrame functions.

A file's *passages* are the places where a licence can be stated: its header comment, the full text of a
licence file, and any paragraph, line or sentence that contains a licence keyword. Each distinct passage
is converted to a sparse TF-IDF vector of unigrams and bigrams, and compared with the templates by cosine
similarity. A file without a match inherits from the licence file in its nearest ancestor directory.

A licence statement may not align with comment, paragraph or sentence boundaries, so *windows* are also used as
passages: token spans of the same length as a template, positioned wherever a bigram aligns with that template.

A false permissive match lets restricted text into a training set, so detection is conservative. Negated and
comparative licence mentions are ignored, a passage must contain a template's version to match it, and a file
that states unrecognized terms does not inherit. If a file or directory has several licences, the most restrictive
wins. A permissive match is discarded if the file also has a restrictive clause or a non-permissive SPDX tag.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vereda.llm.license_templates import PERMISSIVE_LICENSES, RIGHTS_RESERVED, TEMPLATES
from vereda.operators.frames import create_literal_df
from vereda.operators.joins import lookup_join
from vereda.storage.scratch import stage

MIN_COSINE = 0.75
# Assigned to a licence file or notice that matches no template. Overrides licences from ancestor directories.
UNRECOGNIZED = "NOASSERTION"

LICENSE_FILE_PATTERN = r"(?i)(^|/)((un)?licen[cs]e|copying)([-_][\w-]*(\.\d+)?)?(\.(txt|md|rst|lesser|lib))?$"
LICENSE_KEYWORD_PATTERN = r"(?i)licen[cs]e|copyright|rights\W++reserved|public\W++domain|creative\W++commons|\bCC\W*+(BY|0)"
# Matches a statement of licence terms, regardless of which licence it names.
LICENSE_STATEMENT_PATTERN = (
    r"(?im)SPDX-Licen[cs]e-Identifier|\blicen[cs]ed\W++(?:\w++\W++){0,3}?under\b|^\W{0,20}+licen[cs]e: *+\w"
    r"|\b(?:released|distributed|available|offered|published)\W++under\W++(?:\w++\W++){0,12}?licen[cs]e"
)
# Matches a negated licence grant up to the end of its clause, or a licence mentioned only for comparison.
NEGATED_GRANT_PATTERN = (
    r"(?i)(?:\b(?:not|never|no\W++longer)|n['’]t)\W++(?:\w++\s++){0,2}?"
    r"(?:(?:licen[cs]ed|released|distributed|available|offered)\W++under|covered\W++by)\b"
    r"(?:(?![.;!?](?:\s|\z)|\bbut\b|\n\W{0,20}\n)[\s\S]){0,200}+"
    r"|\b(?:unlike|instead\W++of|rather\W++than|(?:in)?compatible\W++with)\s++(?:[\w-]++\s++){0,5}?licen[cs]e\b"
)
# Matches clauses that restrict the rights granted by an accompanying licence.
RESTRICTION_PATTERN = (
    r"(?i)\b(?:commons\W++clause|business\W++source\W++licen[cs]e"
    r"|(?:non\W?+commercial|research|academic|personal|evaluation)\W++(?:use|purposes)\W++only"
    r"|not?\W++(?:\w++\W++){0,3}?commercial\W++(?:use|purposes))\b"
)
# Captures the expression of an SPDX tag, such as ``(MIT OR ISC) AND BUSL-1.1``.
_SPDX_NAME_PATTERN = r"\w++(?:[.-]\w++)*+\+?+"
SPDX_TAG_PATTERN = rf"(?i)SPDX-Licen[cs]e-Identifier:[\h(]*+({_SPDX_NAME_PATTERN}(?:[\h)]++(?:AND|OR|WITH)[\h(]++{_SPDX_NAME_PATTERN})*+)"
# Captures the block comment or consecutive line comments at the start of a text.
HEADER_COMMENT_PATTERN = (
    r"(?s)\A\s*+(/\*.*?\*/|<!--.*?-->|(?:[ \t]*+(?:#|//|--|;|%)[^\n]*+\n?)++)"
)
_SEPARATOR_PATTERNS = (r"\n[^\p{L}\p{N}\n]*\n", r"\n", r"\n|(?<=[.!?])\s")
_TERM_PATTERN = r"\p{L}+|\d+(?:\.\d+)*+"
# Limit the input per task, because text grows about 100x when exploded into terms and postings.
TEXT_BYTES_PER_TASK = 2 << 20
_MAX_TASKS = 1 << 17


def _repartition_by_text_size(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys``, deriving the partition count from the total size of the ``text`` column."""
    num_partitions = (
        df.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ) // TEXT_BYTES_PER_TASK + 1
    return df.repartition(
        min(
            max(num_partitions, df.sparkSession.sparkContext.defaultParallelism),
            _MAX_TASKS,
        ),
        *keys,
    )


def _extract_passages(text: Column, is_license_file: Column) -> Column:
    keyword_passages = [
        F.filter(F.split(text, sep), lambda part: part.rlike(LICENSE_KEYWORD_PATTERN))
        for sep in _SEPARATOR_PATTERNS
    ]
    main_passage = F.array(
        F.when(is_license_file, text).otherwise(
            F.regexp_extract(text, HEADER_COMMENT_PATTERN, 1)
        )
    )
    return F.array_distinct(F.concat(main_passage, *keyword_passages))


def _tokenize(text_col: str) -> Column:
    normalized = F.replace(F.lower(text_col), F.lit("licence"), F.lit("license"))
    return F.array_remove(
        F.regexp_extract_all(normalized, F.lit(_TERM_PATTERN), 0), "the"
    )


def _bigrams(words_col: str) -> Column:
    pairs = F.zip_with(
        words_col,
        F.slice(words_col, 2, F.size(words_col)),
        lambda a, b: F.concat(a, F.lit(" "), b),
    )
    return F.array_compact(pairs)


def _term_frequencies(df: DataFrame, key: str) -> DataFrame:
    """Compute the log-scaled term frequency ``tf`` of every unigram and bigram in ``words``, per ``key``."""
    terms = df.select(
        key, F.explode(F.concat("words", _bigrams("words"))).alias("term")
    )
    return terms.groupBy(key, "term").agg((1 + F.log(F.count("*"))).alias("tf"))


def _version_term() -> Column:
    """Return the term in a template's ``words`` that gives the version in its ``license`` name, or an empty string."""
    version = F.regexp_extract("license", r"-(\d+\.\d+)$", 1)
    variants = F.array(
        version, F.concat(F.lit("version "), F.regexp_replace(version, r"\.0$", ""))
    )
    return F.coalesce(
        F.get(F.array_intersect(variants, F.concat("words", _bigrams("words"))), 0),
        F.lit(""),
    )


class _TemplateIndex:
    """Tokenized licence templates (``wordings``) and an inverted ``index`` of their terms.

    The index stores each ``term`` with its ``idf`` and its weights in the L2-normalized template vectors.
    """

    def __init__(self, spark: SparkSession, templates: Mapping[str, Sequence[str]]):
        rows = [
            (name, *indexed_text)
            for name, texts in templates.items()
            for indexed_text in enumerate(texts)
        ]
        templates_df = create_literal_df(
            spark, rows, "license string, number int, text string"
        )
        template = F.struct(
            "license",
            "number",
            F.size("words").alias("size"),
            _version_term().alias("version"),
        )
        self.wordings = templates_df.withColumn("words", _tokenize("text")).withColumn(
            "template", template
        )
        self.highest_idf = 1 + math.log(1 + len(rows))

        terms = _term_frequencies(self.wordings, "template")
        idf = terms.groupBy("term").agg(
            (1 + F.log((1 + len(rows)) / (1 + F.count("*")))).alias("idf")
        )
        weights = terms.join(idf, "term").withColumn(
            "weight", F.col("tf") * F.col("idf")
        )
        norms = weights.groupBy("template").agg(
            F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm")
        )
        postings = F.collect_list(
            F.struct(
                "template", (F.col("weight") / F.col("norm")).alias("template_weight")
            )
        )
        self.index = stage(
            weights.join(norms, "template")
            .groupBy("term", "idf")
            .agg(postings.alias("postings"))
        )


def _chunk_words(words: Column, max_window_size: int) -> Column:
    """Split words into overlapping chunks of bounded size, keeping those that contain a licence keyword.

    Any span of ``max_window_size`` words that contains a keyword is fully contained in some chunk.
    """

    def build_chunk(start: Column) -> Column:
        is_first = start == 1
        is_last = start + 2 * max_window_size > F.size(words)
        text = F.array_join(F.slice(words, start, 2 * max_window_size), " ")
        return F.struct(
            text.alias("text"), is_first.alias("opens"), is_last.alias("closes")
        )

    starts = F.sequence(
        F.lit(1),
        F.greatest(F.size(words) - max_window_size, F.lit(1)),
        F.lit(max_window_size),
    )
    return F.filter(
        F.transform(starts, build_chunk),
        lambda chunk: chunk["text"].rlike(LICENSE_KEYWORD_PATTERN),
    )


def _extract_windows(
    files: DataFrame, template_index: _TemplateIndex, min_cosine: float
) -> DataFrame:
    """Extract windows from each ``row``'s chunks (``stretches``), returning their ``text`` and template ``size``."""
    keys = ["row", "stretch"]
    chunks = files.select(
        "row", F.posexplode("stretches").alias("stretch", "piece")
    ).select(*keys, "piece.*")
    chunks = _repartition_by_text_size(chunks, *keys).withColumn(
        "words", F.split("text", " ")
    )

    # Prune templates: their norm over the terms shared with a chunk is an upper bound on any window's cosine.
    terms = chunks.select(
        *keys, F.explode(F.array_union("words", _bigrams("words"))).alias("term")
    )
    shared_terms = terms.join(F.broadcast(template_index.index), "term").select(
        *keys, F.inline("postings")
    )
    upper_bound = F.round(F.sqrt(F.sum(F.col("template_weight") ** 2)), 9).alias(
        "ceiling"
    )
    candidates = (
        shared_terms.groupBy(*keys, "template")
        .agg(upper_bound)
        .filter(F.col("ceiling") >= min_cosine)
    )

    # A single-word template has no bigrams, so align it on that word.
    anchor_terms = F.when(F.size("words") == 1, F.col("words")).otherwise(
        _bigrams("words")
    )
    offsets = template_index.wordings.select(
        "template", F.posexplode(anchor_terms).alias("offset", "term")
    )
    positions = chunks.select(
        *keys, F.explode(F.array("words", _bigrams("words"))).alias("terms")
    )
    positions = positions.select(*keys, F.posexplode("terms").alias("place", "term"))
    aligned = positions.join(F.broadcast(offsets), "term").join(
        candidates, [*keys, "template"], "semi"
    )
    span = F.struct((F.col("place") - F.col("offset")).alias("start"), "template.size")
    spans = aligned.groupBy(*keys).agg(F.collect_set(span).alias("spans"))
    windows = chunks.join(spans, keys).select(
        "row", "words", "opens", "closes", F.inline("spans")
    )

    # Drop windows that overrun their chunk, since another chunk contains them. Clamp those that overrun the text.
    start = F.col("start")
    last_start = F.size("words") - F.col("size")
    windows = windows.filter(
        (F.col("opens") | (start >= 0)) & (F.col("closes") | (start <= last_start))
    )
    slice_start = F.greatest(F.least(start, last_start), F.lit(0)) + 1
    return windows.select(
        "row",
        F.array_join(F.slice("words", slice_start, F.col("size")), " ").alias("text"),
        "size",
    )


def _find_best_matches(
    passages: DataFrame, template_index: _TemplateIndex
) -> DataFrame:
    """Match as in ``match_templates``, but skip templates longer than a passage's ``size`` to avoid partial matches."""
    # Every step below groups by passage, so shuffling the texts once here avoids shuffling the exploded terms.
    passages = _repartition_by_text_size(passages, "passage")
    terms = _term_frequencies(
        passages.withColumn("words", _tokenize("text")), "passage"
    )
    terms = terms.join(F.broadcast(template_index.index), "term", "left")
    terms = terms.withColumn(
        "weight", F.col("tf") * F.coalesce("idf", F.lit(template_index.highest_idf))
    )
    norms = terms.groupBy("passage").agg(
        F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm")
    )
    norms = norms.join(passages.select("passage", "size"), "passage")
    products = terms.select("passage", "term", "weight", F.inline("postings")).groupBy(
        "passage", "template"
    )
    has_version = F.bool_or(F.col("template.version").isin("", F.col("term"))).alias(
        "has_version"
    )
    products = products.agg(
        F.sum(F.col("weight") * F.col("template_weight")).alias("product"), has_version
    )
    products = products.filter("has_version").join(norms, "passage")
    products = products.filter(
        F.col("size").isNull() | (F.col("template.size") <= F.col("size"))
    )
    cosine = F.round(F.col("product") / F.col("norm"), 9)
    evidence = F.round("product", 9)
    match = F.struct(
        "template.license", cosine.alias("cosine"), evidence.alias("evidence")
    )
    best_match = F.min_by(match, F.struct(-cosine, "template.license")).alias("match")
    return products.groupBy("passage").agg(best_match).select("passage", "match.*")


def match_templates(
    passages: DataFrame, templates: Mapping[str, Sequence[str]] = TEMPLATES
) -> DataFrame:
    """Return the best ``license`` and its ``cosine`` for each ``passage`` whose ``text`` shares a term with a template.

    ``evidence`` is the scalar projection of the passage vector onto that template. Inverse document
    frequencies are computed over the templates only, so a result does not depend on the rest of the corpus.
    The broadcast index is no larger than the templates the caller already holds in memory.
    """
    passages = passages.select("passage", "text", F.lit(None).cast("int").alias("size"))
    return _find_best_matches(
        passages, _TemplateIndex(passages.sparkSession, templates)
    )


def _has_extra_restrictions(text: Column) -> Column:
    """Check for a restrictive clause, or an SPDX tag naming anything but permissive licences and licence exceptions."""
    spdx_tokens = F.split(
        F.lower(F.array_join(F.regexp_extract_all(text, F.lit(SPDX_TAG_PATTERN)), " ")),
        r"[\h()+]+",
    )
    allowed = ["", "and", "or", "with", *map(str.lower, PERMISSIVE_LICENSES)]
    return text.rlike(RESTRICTION_PATTERN) | F.exists(
        spdx_tokens, lambda token: ~token.isin(allowed) & ~token.contains("-exception")
    )


def _most_restrictive(*columns: str, yields: Column | bool = False) -> Column:
    """Select the most restrictive licence in a group, breaking ties by highest evidence and then by name.

    Rows where ``yields`` is true are selected only if the group has no other rows.
    """
    license_id = F.col("license")
    restriction_tiers = [
        license_id == RIGHTS_RESERVED,
        license_id.rlike("-N[CD]-"),
        ~license_id.isin(UNRECOGNIZED, *PERMISSIVE_LICENSES),
    ]
    sort_keys = [
        ~in_tier for in_tier in (*restriction_tiers, license_id == UNRECOGNIZED)
    ]
    return F.min_by(
        F.struct(*columns),
        F.struct(F.lit(yields), *sort_keys, -F.col("evidence"), *columns),
    )


def _resolve_inherited_licenses(files: DataFrame) -> DataFrame:
    """Resolve each ``directory``'s ``inherited`` licence from the nearest licence file at or above it, if any."""
    license_files = files.filter("is_license_file").withColumn(
        "license", F.coalesce("license", F.lit(UNRECOGNIZED))
    )
    declared = license_files.groupBy(F.col("directory").alias("ancestor"))
    declared = declared.agg(
        _most_restrictive("license", "cosine", "path").alias("inherited")
    )
    depths = F.explode(F.sequence(F.lit(0), F.size("directory"))).alias("depth")
    ancestors = (
        files.select("directory").dropna().distinct().select("directory", depths)
    )
    joined = lookup_join(
        ancestors.withColumn("ancestor", F.slice("directory", 1, F.col("depth"))),
        declared,
        "ancestor",
    )
    return (
        joined.dropna()
        .groupBy("directory")
        .agg(F.max_by("inherited", "depth").alias("inherited"))
    )


def scan_licenses(
    files: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    min_cosine: float = MIN_COSINE,
) -> DataFrame:
    """Detect the licence of each row in ``files``, which has a ``doc_id``, a slash-separated ``path`` and a ``text``.

    ``origin`` is the source of the ``license``: ``notice`` (stated in the file), ``license_file``,
    ``inherited`` or ``none``. ``declared_in`` is the path of the declaring file, and ``cosine`` is the match
    score. A licence file or notice that matches no template is reported as ``UNRECOGNIZED``.
    If several licences apply, those that restrict use take precedence and permissive ones rank last.

    A file with null or empty text can only inherit a licence, and a file without a path cannot inherit. Empty
    and ``.`` path segments are ignored. Ties are broken by licence name, then by path. Duplicate rows and rows
    with a null id each produce an output row, extra columns are ignored, and empty input gives empty output.
    A text that contains a licence keyword is tokenized in full by one task, so it must fit in memory.
    """
    path = F.col("path").cast("string")
    text = F.col("text").cast("string")
    is_license_file = F.coalesce(path.rlike(LICENSE_FILE_PATTERN), F.lit(False))
    text = F.when(is_license_file | text.rlike(LICENSE_KEYWORD_PATTERN), text)
    files = files.select(
        "doc_id",
        path.alias("path"),
        is_license_file.alias("is_license_file"),
        text.alias("text"),
    )
    template_index = _TemplateIndex(files.sparkSession, templates)
    max_template_size = (
        template_index.wordings.agg(F.max("template.size")).first()[0] or 1
    )
    passages = _extract_passages(F.col("text"), F.col("is_license_file"))
    chunks = _chunk_words(F.col("words"), max_template_size)
    has_statement = F.col("is_license_file") | F.coalesce(
        F.col("text").rlike(LICENSE_STATEMENT_PATTERN), F.lit(False)
    )
    files = files.withColumns(
        {
            "states_terms": has_statement,
            "asks_for_more": _has_extra_restrictions(F.col("text")),
        }
    )
    files = files.withColumn(
        "text", F.regexp_replace("text", NEGATED_GRANT_PATTERN, "")
    )
    files = files.withColumn("words", _tokenize("text")).withColumns(
        {"passages": passages, "stretches": chunks}
    )
    files = stage(
        files.drop("text", "words").withColumn("row", F.monotonically_increasing_id())
    )

    candidates = files.select("row", F.explode("passages").alias("text"))
    candidates = candidates.unionByName(
        stage(_extract_windows(files, template_index, min_cosine)),
        allowMissingColumns=True,
    )
    candidates = candidates.withColumn(
        "passage", F.unhex(F.md5(F.format_string("%s %s", "size", "text")))
    )
    matches = _find_best_matches(
        stage(candidates.select("passage", "text", "size").distinct()), template_index
    )
    file_matches = candidates.select("row", "passage").join(
        stage(matches.filter(F.col("cosine") >= min_cosine)), "passage"
    )
    # Treat "all rights reserved" as a fallback, since many licence grants start with such a copyright line.
    most_restrictive = _most_restrictive(
        "license", "cosine", "evidence", yields=F.col("license") == RIGHTS_RESERVED
    )
    own_licenses = file_matches.groupBy("row").agg(most_restrictive.alias("own"))
    is_overridden = F.col("asks_for_more") & F.col("own.license").isin(
        *PERMISSIVE_LICENSES
    )
    has_own_license = F.col("states_terms") | F.col("own").isNotNull()
    files = files.join(own_licenses, "row", "left").withColumn(
        "states_own", has_own_license
    )
    files = files.withColumn("own", F.when(~is_overridden, F.col("own")))

    segments = F.split(F.regexp_replace("path", "(^|/)[^/]*+$", ""), "/")
    directory = F.filter(segments, lambda segment: ~segment.isin("", "."))
    files = files.select("doc_id", "path", "is_license_file", "states_own", "own.*")
    files = stage(files.withColumn("directory", directory))
    own_statement = F.struct(
        F.coalesce("license", F.lit(UNRECOGNIZED)).alias("license"), "cosine", "path"
    )
    statement = F.when(F.col("states_own"), own_statement).otherwise(F.col("inherited"))
    origin = F.when(F.col("is_license_file"), "license_file").when(
        F.col("states_own"), "notice"
    )
    return lookup_join(files, _resolve_inherited_licenses(files), "directory").select(
        "doc_id",
        "path",
        statement["license"].alias("license"),
        statement["cosine"].alias("cosine"),
        origin.when(F.col("inherited").isNotNull(), "inherited")
        .otherwise("none")
        .alias("origin"),
        statement["path"].alias("declared_in"),
    )
