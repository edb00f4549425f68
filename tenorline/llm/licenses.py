"""Detect each file's license from its own notices or the nearest license file up the tree.

Files are matched map-side against broadcast templates, as described in ``license_matching``. Only
paths and match results are shuffled.
"""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    coalesce,
    col,
    greatest,
    isnotnull,
    lit,
    lower,
    max_by,
    min_by,
    posexplode_outer,
    regexp_replace,
    split,
    struct,
    transform,
    when,
)

from tenorline.llm import ragged
from tenorline.llm.corpus import deduplicate_by_key, text_bytes
from tenorline.llm.license_matching import (
    LICENSE_KEYWORDS,
    UNRECOGNISED,
    Match,
    Templates,
    match_headers,
    match_license_file,
)
from tenorline.llm.license_templates import FULL_TEXTS, LONG_NAMES, TEMPLATES
from tenorline.llm.skew import salted_join
from tenorline.llm.workspace import workspace

# Template terms are broadcast, so the total template size is limited.
MAX_TEMPLATE_CHARACTERS = 5_000_000

_LICENSE_FILE = (
    r"(?i)(^|/)(un)?(licen[cs]e|copying)([-_][^/.]*)?(\.(txt|md|rst|lesser))?\z"
)


def scan_licenses(
    files_df: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    min_similarity: float = 0.6,
    full_texts: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Detect the license of each file in a DataFrame of ``doc_id, path, text``.

    Any line, comment block or run of adjacent lines that mentions licensing is treated as a header,
    regardless of its position in the file. Runs do not need comment markers and are limited to the
    word count of the longest template. The most similar template is selected, with ties going to
    the first identifier, and ``basis`` is set to ``own``. A file that declares a license with no
    template, or only negates a license, gets ``NOASSERTION`` and does not inherit one.

    License files, such as ``LICENSE`` or ``COPYING.md``, are first matched as a whole, including
    against ``full_texts``, which defaults to the ``FULL_TEXTS`` of the licenses in ``templates``.
    For long files, a full-text match takes precedence over header matches.

    Other files inherit from the license file in their own directory or its nearest ancestor, with
    ``basis`` set to ``inherited`` and ``decided_by`` to that file's path. If a directory has several
    license files, the best match is used. An unmatched license file yields ``NOASSERTION`` instead
    of falling back to a parent directory. If no license applies, ``basis`` is ``none``.

    Paths use ``/`` as the separator, and files without a path do not inherit a license. Null or
    empty texts have no headers, and long texts are searched without truncation. IDs are
    deduplicated with ``corpus.deduplicate_by_key``. Empty input produces an empty result. Other
    columns are ignored.

    Returns ``doc_id, path, license, similarity, basis, decided_by``.
    """
    if full_texts is None:
        full_texts = {spdx_id: FULL_TEXTS.get(spdx_id, ()) for spdx_id in templates}
    with workspace(files_df.sparkSession, "licenses") as ws:
        files_df = deduplicate_by_key(
            files_df.select("doc_id", "path", "text")
        ).withColumn(
            "is_license_file", coalesce(col("path").rlike(_LICENSE_FILE), lit(False))
        )
        matches_df = _find_best_matches(files_df, templates, full_texts, min_similarity)
        fallback_license = when(col("is_license_file"), UNRECOGNISED)
        scanned_df = ws.table(
            files_df.drop("text")
            .join(matches_df, "doc_id", "left")
            .withColumn("license", coalesce("license", fallback_license))
            .withColumn("directory", _directory_parts(col("path")))
        )
        finding = struct("license", "similarity", col("path").alias("decided_by"))
        license_files_df = scanned_df.where("is_license_file").select(
            "directory", finding.alias("finding")
        )
        directory_licenses_df = ws.table(
            _join_nearest_license(
                scanned_df.groupBy("directory").count(), license_files_df
            )
        )

        has_own_license = col("license").isNotNull()
        resolved_finding = when(has_own_license, finding).otherwise(col("finding"))
        basis = (
            when(has_own_license, "own")
            .when(isnotnull("finding"), "inherited")
            .otherwise("none")
        )
        return ws.result(
            salted_join(
                scanned_df,
                directory_licenses_df,
                "directory",
                "doc_id",
                "count",
                "left",
            ).select(
                "doc_id",
                "path",
                resolved_finding.license.alias("license"),
                resolved_finding.similarity.alias("similarity"),
                basis.alias("basis"),
                resolved_finding.decided_by.alias("decided_by"),
            )
        )


def _find_best_matches(
    files_df: DataFrame,
    templates: Mapping[str, Sequence[str]],
    full_texts: Mapping[str, Sequence[str]],
    min_similarity: float,
) -> DataFrame:
    """Return ``doc_id, license, similarity`` for files that declare their own license."""
    header_texts = [
        (spdx_id, text)
        for spdx_id, texts in templates.items()
        for text in (f"SPDX-License-Identifier: {spdx_id}", *texts)
    ]
    all_texts = header_texts + [
        (spdx_id, text) for spdx_id, texts in full_texts.items() for text in texts
    ]
    if (
        not header_texts
        or sum(len(text) for _, text in all_texts) > MAX_TEMPLATE_CHARACTERS
    ):
        raise ValueError(
            f"Templates must have from 1 to {MAX_TEMPLATE_CHARACTERS} characters"
        )
    # Headers use separate term weights because the full texts would overweight common words.
    header_templates = Templates(header_texts, LONG_NAMES)
    file_templates = Templates(all_texts, LONG_NAMES)

    def match_file(text: bytes, is_license_file: bool) -> Match | None:
        decoded = text.decode(errors="replace")
        if is_license_file:
            return match_license_file(
                decoded, header_templates, file_templates, min_similarity
            )
        return match_headers(decoded, header_templates, min_similarity)

    def match_batches(batches: ragged.Batches) -> ragged.Batches:
        for batch in ragged.split_batches(batches):
            rows = zip(batch["text"].to_pylist(), batch["is_license_file"].to_pylist())
            matches = [match_file(*row) or (None, None) for row in rows]
            licenses = pa.array([spdx_id for spdx_id, _ in matches], pa.string())
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "license": licenses,
                    "similarity": pa.array(
                        [similarity for _, similarity in matches], pa.float64()
                    ),
                }
            ).filter(licenses.is_valid())

    # A keyword phrase may span a line break, so prefilter on its last word only.
    may_contain_keyword = greatest(
        *(lower("text").contains(keyword.split()[-1]) for keyword in LICENSE_KEYWORDS)
    )
    id_type = files_df.schema["doc_id"].dataType.simpleString()
    return (
        files_df.where(col("is_license_file") | may_contain_keyword)
        .select("doc_id", "is_license_file", text_bytes())
        .mapInArrow(
            match_batches, f"doc_id {id_type}, license string, similarity double"
        )
    )


def _directory_parts(path: Column) -> Column:
    """Return the directory components, prefixed with a root entry. Empty if the path is null."""
    parts = split(regexp_replace(path, r"[^/]*\z", ""), "/")
    directory_names = F.filter(parts, lambda part: ~part.isin("", "."))
    return coalesce(array_prepend(directory_names, ""), array())


def _join_nearest_license(
    directories_df: DataFrame, license_files_df: DataFrame
) -> DataFrame:
    """Add the ``finding`` of the nearest license file in each directory or its ancestors."""
    sort_key = struct(-coalesce("finding.similarity", lit(0.0)), "finding")
    best_findings_df = license_files_df.groupBy(col("directory").alias("ancestor")).agg(
        min_by("finding", sort_key).alias("finding")
    )
    ancestors = transform(
        "directory", lambda _, depth: F.slice("directory", 1, depth + 1)
    )
    ancestors_df = directories_df.select(
        "*", posexplode_outer(ancestors).alias("depth", "ancestor")
    )
    license_depth = when(isnotnull("finding"), col("depth"))
    return (
        salted_join(ancestors_df, best_findings_df, "ancestor", "directory", how="left")
        .groupBy(directories_df.columns)
        .agg(max_by("finding", license_depth).alias("finding"))
    )
