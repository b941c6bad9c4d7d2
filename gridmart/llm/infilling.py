"""The fill-in-the-middle (FIM) transformation (Bavarian et al., 2022).

Each document is split at two random points and its middle is moved to the end, so that an
autoregressive model learns infilling. Split points are sampled as boundary ranks and converted to
byte offsets with the learned index in ``rank_index``. No shuffle is required.
"""

from __future__ import annotations

from dataclasses import astuple, dataclass
from itertools import permutations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmart.llm.expressions import seeded_random_ints, text_or_empty
from gridmart.llm.frames import private
from gridmart.llm.rank_index import build_boundary_index, get_byte_offset, count_units

# Output formats: unchanged text, prefix-suffix-middle and suffix-prefix-middle.
PLAIN, PSM, SPM = "plain", "psm", "spm"


@dataclass(frozen=True)
class Sentinels:
    """Tokens that precede the three segments. They must not overlap, or parsing is ambiguous."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __post_init__(self) -> None:
        tokens = astuple(self)
        has_nested = any(inner in outer for inner, outer in permutations(tokens, 2))
        suffixes = [token[start:] for token in tokens for start in range(1, len(token))]
        if has_nested or any(
            token.startswith(suffix) for token, suffix in product(tokens, suffixes)
        ):
            raise ValueError(f"the sentinels {tokens} can overlap")


@dataclass(frozen=True)
class InfillingConfig:
    """FIM settings: transform ``percent`` of documents, using SPM for ``spm_percent`` of those."""

    seed: int = 1
    percent: int = 90
    spm_percent: int = 20
    sentinels: Sentinels = Sentinels()


def fill_in_middle(
    docs_df: DataFrame,
    config: InfillingConfig = InfillingConfig(),
    index: Column | None = None,
) -> DataFrame:
    """Apply FIM, adding each document's ``form``, ``output``, ``n_units`` and segment lengths.

    ``index`` is the result of ``build_boundary_index`` for the text, materialized or not, and
    defaults to code point boundaries. ``prefix_chars`` and ``middle_chars`` count code points and
    are null for plain output. Any segment may be empty, e.g. the middle if the split points match.

    Texts that are null, empty or contain a sentinel stay plain; null becomes an empty string.
    Sampling depends only on the seed and ``doc_id``, so results are deterministic across duplicate
    rows and task retries.
    """
    index_col, random_col, start_col, end_col = map(
        private, ("index", "drawn", "start", "end")
    )
    text = text_or_empty()
    sentinels = config.sentinels
    form = F.col("form")
    n_units = count_units(F.col(index_col))
    random_ints = F.col(random_col)

    has_sentinel = F.greatest(*(text.contains(token) for token in astuple(sentinels)))
    is_plain = (n_units == 0) | (random_ints[2] % 100 >= config.percent) | has_sentinel
    is_spm = random_ints[3] % 100 < config.spm_percent
    split_points = random_ints[0] % (n_units + 1), random_ints[1] % (n_units + 1)
    split_cols = {
        "n_units": n_units,
        "form": F.when(is_plain, PLAIN).when(is_spm, SPM).otherwise(PSM),
        start_col: F.least(*split_points),
        end_col: F.greatest(*split_points),
    }
    byte_offsets = {
        name: get_byte_offset(F.col(index_col), F.col(name))
        for name in (start_col, end_col)
    }

    def slice_bytes(start: Column, end: Column) -> Column:
        length = (end - start).cast("int")
        return F.substr(text.cast("binary"), start.cast("int") + 1, length).cast(
            "string"
        )

    prefix = slice_bytes(F.lit(0), F.col(start_col))
    middle = slice_bytes(F.col(start_col), F.col(end_col))
    prefix_parts = F.lit(sentinels.prefix), prefix
    suffix_parts = F.lit(sentinels.suffix), slice_bytes(
        F.col(end_col), F.octet_length(text)
    )
    middle_parts = F.lit(sentinels.middle), middle
    output_cols = {
        "prefix_chars": F.when(form != PLAIN, F.length(prefix).cast("long")),
        "middle_chars": F.when(form != PLAIN, F.length(middle).cast("long")),
        "output": F.when(
            form == PSM, F.concat(*prefix_parts, *suffix_parts, *middle_parts)
        )
        .when(form == SPM, F.concat(*suffix_parts, *prefix_parts, *middle_parts))
        .otherwise(text),
    }
    return (
        docs_df.withColumn(
            index_col, build_boundary_index(F.col("text")) if index is None else index
        )
        .withColumn(random_col, F.array(*seeded_random_ints(config.seed, 4)))
        .withColumns(split_cols)
        .withColumns(byte_offsets)
        .withColumns(output_cols)
        .drop(index_col, random_col, start_col, end_col)
    )


def restore_text(
    output: Column, form: Column, sentinels: Sentinels = Sentinels()
) -> Column:
    """Reconstruct the original text from a FIM ``output`` and its ``form``."""

    def split_on(text: Column, token: str) -> tuple[Column, Column]:
        return F.substring_index(text, token, 1), F.substring_index(text, token, -1)

    context, middle = split_on(output, sentinels.middle)

    def parse_context(first_token: str, second_token: str) -> tuple[Column, Column]:
        first, second = split_on(context, second_token)
        return F.substr(first, F.lit(len(first_token) + 1)), second

    def reassemble(prefix: Column, suffix: Column) -> Column:
        return F.concat(prefix, middle, suffix)

    return (
        F.when(
            form == PSM, reassemble(*parse_context(sentinels.prefix, sentinels.suffix))
        )
        .when(
            form == SPM,
            reassemble(*reversed(parse_context(sentinels.suffix, sentinels.prefix))),
        )
        .otherwise(output)
    )
