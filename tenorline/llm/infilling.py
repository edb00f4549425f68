"""Fill-in-the-middle (FIM): move the middle of a text to its end, so a model learns to infill.

See Bavarian et al., "Efficient Training of Language Models to Fill in the Middle". The candidate
split points for a batch of texts are stored in one Roaring-style set. A rank query counts a text's
units, and a select query maps its two random draws to offsets. Only those numbers are returned from
Python; built-in functions split and concatenate the text. The transform is stateless and needs no
shuffle, so it also works on streaming DataFrames.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import permutations, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    length,
    lit,
    substring,
    substring_index,
    when,
    zeroifnull,
)

from tenorline.llm import ragged, words
from tenorline.llm.corpus import seeded_random_ints, text_bytes
from tenorline.llm.roaring import PositionSet

_BATCH_BYTES = 4 << 20


@dataclass(frozen=True)
class Sentinels:
    """Sentinel tokens that mark the start of the prefix, suffix and middle.

    A sentinel must not contain or overlap another, or overlap itself, so that concatenating the
    parts cannot create a spurious one.
    """

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __post_init__(self):
        nested = any(token in other for token, other in permutations(self.all, 2))
        overlapping = any(
            other.startswith(token[start:])
            for token, other in product(self.all, repeat=2)
            for start in range(1, len(token))
        )
        if nested or overlapping:
            raise ValueError(f"The sentinels {self.all} contain or overlap each other")

    @property
    def all(self) -> tuple[str, str, str]:
        return self.prefix, self.suffix, self.middle


def _line_starts(data: np.ndarray) -> np.ndarray:
    return data[:-1] == ord("\n")


def _word_starts(data: np.ndarray) -> np.ndarray:
    is_space = words.is_space(data)
    return is_space[:-1] & ~is_space[1:]


def _character_starts(data: np.ndarray) -> np.ndarray:
    return data[1:] & 0xC0 != 0x80


# Each function returns a mask of unit starts for every byte but the first. Lines include their line
# feed, and words their trailing whitespace. Leading whitespace in a text is a separate unit.
UNITS = {"line": _line_starts, "word": _word_starts, "character": _character_starts}


def fill_in_middle(
    docs: DataFrame,
    unit: str = "line",
    percent: int = 100,
    spm_percent: int = 50,
    seed: int = 7,
    sentinels: Sentinels = Sentinels(),
) -> DataFrame:
    """Return ``doc_id, n_units, form, prefix, middle, suffix`` and FIM-formatted ``text`` per row.

    Each text is split at two unit boundaries, sampled deterministically from ``seed`` and its id.
    About ``percent`` percent of texts are transformed: ``spm_percent`` percent of those to suffix,
    prefix, middle order (form "spm"), and the rest to prefix, suffix, middle ("psm"). Each part is
    preceded by its sentinel. If both split points are equal, the middle is empty.

    All other rows have form "plain" and null parts. This includes null texts (returned as empty),
    empty texts, texts containing a sentinel and rows with a null id. Rows are processed
    independently, so duplicates are preserved and empty input returns no rows. Texts are never
    truncated. Other columns are ignored.
    """
    if unit not in UNITS:
        raise ValueError(f"unit must be one of {', '.join(UNITS)}")
    *split_draws, rate_draw, order_draw = seeded_random_ints(seed, 4)
    text = col("text").cast("string")
    prefix_token, suffix_token, middle_token = sentinels.all
    has_sentinel = (
        text.contains(prefix_token)
        | text.contains(suffix_token)
        | text.contains(middle_token)
    )
    should_transform = (rate_draw % 100 < percent) & (text != "") & ~has_sentinel
    fim_order = when(order_draw % 100 < spm_percent, "spm").otherwise("psm")

    def extract_part(start: Column, end: Column) -> Column:
        part = substring("text", start + 1, end - start).cast("string")
        return when(col("form") != "plain", part)

    middle_start = col("cuts.first")
    middle_end = col("cuts.second")
    parts = {
        "prefix": extract_part(lit(0), middle_start),
        "middle": extract_part(middle_start, middle_end),
        "suffix": extract_part(middle_end, length("text")),
    }
    return (
        docs.select(col("doc_id").cast("long"), text_bytes())
        .withColumn(
            "cuts", _make_split_udf(UNITS[unit])("text", *map(zeroifnull, split_draws))
        )
        .withColumn("form", when(should_transform, fim_order).otherwise("plain"))
        .withColumns(parts)
        .select(
            "doc_id",
            "cuts.n_units",
            "form",
            *parts,
            _format_fim_text(text, sentinels).alias("text"),
        )
    )


def restore(text: Column, form: Column, sentinels: Sentinels = Sentinels()) -> Column:
    """Reconstruct the original text from the ``text`` and ``form`` output by ``fill_in_middle``."""

    def text_after(token: str, source: Column) -> Column:
        return substring_index(source, token, -1)

    def text_before(token: str) -> Column:
        return substring_index(text, token, 1)

    prefix, suffix, middle = sentinels.all

    def reassemble(after_prefix: str, after_suffix: str) -> Column:
        outer_parts = text_after(prefix, text_before(after_prefix)), text_after(
            suffix, text_before(after_suffix)
        )
        return concat(outer_parts[0], text_after(middle, text), outer_parts[1])

    return (
        when(form == "psm", reassemble(after_prefix=suffix, after_suffix=middle))
        .when(form == "spm", reassemble(after_prefix=middle, after_suffix=prefix))
        .otherwise(text)
    )


def compute_split_offsets(
    texts: pa.Array, draws: np.ndarray, unit_starts: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Return a three-row array of each text's unit count and its two sorted split offsets in bytes.

    A text with n units has n + 1 boundaries. Each of its two ``draws`` selects one, modulo n + 1.
    """
    data, offsets = ragged.from_binary(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = unit_starts(data)
    is_boundary[offsets] = True
    boundaries = PositionSet(is_boundary)
    start_ranks = boundaries.rank(offsets)
    n_units = np.diff(start_ranks)
    split_ranks = start_ranks[:-1] + np.sort(draws % (n_units + 1), axis=0)
    return np.vstack(
        [n_units, boundaries.select(split_ranks.ravel()).reshape(2, -1) - offsets[:-1]]
    )


def _make_split_udf(
    unit_starts: Callable[[np.ndarray], np.ndarray],
) -> Callable[..., Column]:
    @arrow_udf("n_units long, first long, second long")
    def compute_splits(
        texts: pa.Array, first_draw: pa.Array, second_draw: pa.Array
    ) -> pa.Array:
        draws = np.stack([first_draw.to_numpy(), second_draw.to_numpy()])
        splits = np.empty((3, len(texts)), np.int64)
        for rows in ragged.slices_by_size(
            pc.binary_length(texts).to_numpy(), _BATCH_BYTES
        ):
            splits[:, rows] = compute_split_offsets(
                texts[rows], draws[:, rows], unit_starts
            )
        return pa.StructArray.from_arrays(list(splits), ["n_units", "first", "second"])

    return compute_splits


def _format_fim_text(text: Column, sentinels: Sentinels) -> Column:
    prefix, suffix, middle = (
        concat(lit(token), col(name))
        for name, token in zip(("prefix", "suffix", "middle"), sentinels.all)
    )
    return (
        when(col("form") == "psm", concat(prefix, suffix, middle))
        .when(col("form") == "spm", concat(suffix, prefix, middle))
        .otherwise(text)
    )
