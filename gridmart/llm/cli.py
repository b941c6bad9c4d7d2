"""Corpus preparation jobs. Each reads a Parquet table and writes its result to a new directory."""

from __future__ import annotations

from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmart.llm import (
    language,
    licenses,
    mixing,
    packing,
    quality,
    secrets,
    sharding,
    tokens,
)
from gridmart.llm.decontamination import (
    WinnowingConfig,
    measure_benchmark_contamination,
    decontaminate,
)
from gridmart.llm.infilling import InfillingConfig, Sentinels, fill_in_middle
from gridmart.llm.minmax_hash import SimilarityConfig, drop_near_duplicates
from gridmart.llm.range_join import find_near_duplicate_vectors
from gridmart.llm.rank_index import UNITS, build_boundary_index
from gridmart.llm.resampling import fit_importance, resample, add_importance_weights
from gridmart.llm.substrings import remove_repeated_passages
from gridmart.session import build_session, clear_scratch

Job = Callable[[DataFrame, Namespace], None]


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand in its own Spark session."""
    args = parse_args(argv)
    spark = build_session(f"gridmart.llm {args.name}")
    try:
        run(spark, args)
    finally:
        clear_scratch(spark)
        spark.stop()


def run(spark: SparkSession, args: Namespace) -> None:
    """Run the selected job. Fails without overwriting if the output path already exists."""
    args.job(spark.read.parquet(args.table), args)


def parse_args(argv: Sequence[str] | None = None) -> Namespace:
    """Parse command-line arguments, setting ``job`` to the subcommand's handler."""
    parser = ArgumentParser(prog="gridmart.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="name", required=True, metavar="command")

    def add_command(name: str, job: Job) -> Callable[..., object]:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument("table", help="the Parquet file or folder to read")
        subparser.add_argument(
            "--to", required=True, help="a new folder for the result"
        )
        subparser.set_defaults(job=job)
        return subparser.add_argument

    add_arg = add_command("filter-languages", _filter_languages)
    add_arg(
        "--labelled",
        help="a table with text and lang to learn from, instead of the input",
    )
    add_arg(
        "--min-score", type=float, default=0.5, help="the least share of known n-grams"
    )

    add_arg = add_command("judge-quality", _score_quality)
    add_arg(
        "--trusted",
        required=True,
        help="an SQL condition that holds for exemplary rows",
    )
    add_arg("--min-score", type=float, default=-0.3, help="in nats per n-gram")

    add_command("scan-licenses", _scan_licenses)

    add_arg = add_command("redact-secrets", _redact_secrets)
    add_arg(
        "--ledger",
        required=True,
        help="a folder that remembers what earlier runs scanned",
    )

    add_arg = add_command("drop-duplicates", _drop_duplicates)
    add_arg(
        "--percent",
        type=int,
        default=SimilarityConfig.percent,
        help="the least Jaccard similarity",
    )

    add_arg = add_command("cut-repeats", _remove_repeated_passages)
    add_arg(
        "--window",
        type=int,
        default=35,
        help="the words in the shortest passage to cut",
    )

    add_arg = add_command("group-embeddings", _group_embeddings)
    add_arg("--min-cosine", type=float, default=0.9, help="the least cosine of a link")

    add_decontaminate_arg = add_command("decontaminate", _decontaminate)
    add_decontaminate_arg(
        "--drop",
        action="store_true",
        help="drop whole documents instead of cutting passages",
    )
    for add_arg in (
        add_decontaminate_arg,
        add_command("report-leaks", _report_contamination),
    ):
        add_arg(
            "--benchmark", required=True, help="a table of items with item_id and text"
        )
        add_arg(
            "--window",
            type=int,
            default=WinnowingConfig.window,
            help="words in the shortest match",
        )

    add_arg = add_command("resample", _resample)
    add_arg(
        "--target",
        required=True,
        help="a table with the text that the sample should resemble",
    )
    add_arg("--percent", type=int, default=5, help="how many of the documents to draw")
    add_arg("--min-words", type=int, default=20, help="shorter documents take no part")
    add_arg("--seed", type=int, default=42, help="decides the noise on the weights")

    add_arg = add_command("fill-in-middle", _fill_in_middle)
    add_arg(
        "--unit", choices=UNITS, default="code_point", help="what a cut never divides"
    )
    add_arg(
        "--percent",
        type=int,
        default=InfillingConfig.percent,
        help="how many texts to rearrange",
    )
    add_arg(
        "--spm-percent",
        type=int,
        default=InfillingConfig.spm_percent,
        help="of those, suffix first",
    )
    add_arg("--sentinels", nargs=3, default=(), metavar=("PREFIX", "SUFFIX", "MIDDLE"))
    add_arg(
        "--seed",
        type=int,
        default=InfillingConfig.seed,
        help="decides the cuts; vary it by epoch",
    )

    add_arg = add_command("mix", _mix_sources)
    add_arg(
        "--share",
        type=_parse_share,
        action="append",
        metavar="SOURCE=N",
        help="once per source",
    )
    add_arg(
        "--rest", type=int, default=0, help="the share of all sources without a --share"
    )
    add_arg("--seed", type=int, default=0, help="decides the order within each source")

    add_arg = add_command("pack", _pack_sequences)
    add_arg("--tokenizer", required=True, help="a file of the tokenizers library")
    add_arg("--end-id", type=int, required=True, help="the id that closes a document")
    add_arg("--pad-id", type=int, required=True, help="the id that fills up a sequence")
    add_arg(
        "--window",
        type=int,
        default=2048,
        help="the tokens in a sequence, a multiple of 8",
    )
    add_arg(
        "--order",
        default="doc_id",
        help="the column that sequences follow, such as position",
    )

    add_arg = add_command("shard", _shard_documents)
    add_arg("--shards", type=int, required=True, help="how many shards there are")

    return parser.parse_args(argv)


def _parse_share(argument: str) -> tuple[str, int]:
    source, _, share = argument.rpartition("=")
    if not source or not share.isdecimal():
        raise ArgumentTypeError(
            f"expected a source, '=' and a whole number, not {argument!r}"
        )
    return source, int(share)


def _filter_languages(docs: DataFrame, args: Namespace) -> None:
    """Keep documents written in one of the labelled languages."""
    labelled = docs.sparkSession.read.parquet(args.labelled) if args.labelled else docs
    filters = language.fit_language_filters(labelled)
    language.keep_known_languages(docs, filters, args.min_score).write.parquet(args.to)


def _score_quality(docs: DataFrame, args: Namespace) -> None:
    """Add text statistics, a quality score based on the trusted documents, and a keep flag."""
    log_ratios = quality.fit_log_ratios(docs, F.expr(args.trusted))
    quality.score_quality(docs, log_ratios, args.min_score).write.parquet(args.to)


def _scan_licenses(docs: DataFrame, args: Namespace) -> None:
    """Add each document's declared licenses and their most restrictive category."""
    licenses.scan_licenses(docs).write.parquet(args.to)


def _redact_secrets(docs: DataFrame, args: Namespace) -> None:
    """Replace credentials with placeholders and record their types and original offsets."""
    scanned = secrets.scan_secrets(
        docs, secrets.ScanLedger(docs.sparkSession, args.ledger)
    )
    redacted_text = secrets.redact_text(F.col("text"), F.col("secrets"))
    scanned.withColumn("text", redacted_text).write.parquet(args.to)


def _drop_duplicates(docs: DataFrame, args: Namespace) -> None:
    """Deduplicate documents, keeping one per near-duplicate cluster."""
    drop_near_duplicates(docs, SimilarityConfig.at(args.percent)).write.parquet(args.to)


def _remove_repeated_passages(docs: DataFrame, args: Namespace) -> None:
    """Remove repeated passages. Texts with nothing to remove keep their original whitespace."""
    deduplicated = remove_repeated_passages(docs, args.window)
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text"))
    deduplicated.withColumn("text", text).drop("kept_text").write.parquet(args.to)


def _group_embeddings(vectors: DataFrame, args: Namespace) -> None:
    """Cluster near-duplicate vectors and flag one per cluster to keep."""
    find_near_duplicate_vectors(vectors, args.min_cosine).write.parquet(args.to)


def _decontaminate(docs: DataFrame, args: Namespace) -> None:
    """Remove passages that overlap a benchmark and list the matching benchmark items."""
    benchmark = docs.sparkSession.read.parquet(args.benchmark)
    cleaned = decontaminate(docs, benchmark, WinnowingConfig(args.window))
    (cleaned.filter("n_hit = 0") if args.drop else cleaned).write.parquet(args.to)


def _report_contamination(docs: DataFrame, args: Namespace) -> None:
    """Report the number of leaked words and matching documents for each benchmark item."""
    benchmark = docs.sparkSession.read.parquet(args.benchmark)
    measure_benchmark_contamination(
        docs, benchmark, WinnowingConfig(args.window)
    ).write.parquet(args.to)


def _resample(docs: DataFrame, args: Namespace) -> None:
    """Sample a percentage of the documents, weighted toward those resembling a target corpus."""
    model = fit_importance(docs, docs.sparkSession.read.parquet(args.target))
    ranked = resample(
        add_importance_weights(docs, model), args.percent, args.min_words, args.seed
    )
    ranked.filter("rank IS NOT NULL").write.parquet(args.to)


def _fill_in_middle(docs: DataFrame, args: Namespace) -> None:
    """Move a random middle span of each sampled text to the end, delimited by sentinel tokens."""
    sentinels = Sentinels(*args.sentinels)
    config = InfillingConfig(args.seed, args.percent, args.spm_percent, sentinels)
    examples = fill_in_middle(
        docs, config, build_boundary_index(F.col("text"), args.unit)
    )
    examples.withColumn("text", F.col("output")).drop("output").write.parquet(args.to)


def _mix_sources(docs: DataFrame, args: Namespace) -> None:
    """Interleave sources until one is exhausted. Without --share, downweight the largest ones."""
    if args.share:
        weights = mixing.MixtureWeights(dict(args.share), args.rest)
    else:
        weights = mixing.compute_tempered_weights(docs)
    mixed = mixing.mix_sources(docs, weights, seed=args.seed)
    mixed.filter("selected").drop("selected").orderBy("position").write.parquet(args.to)


def _pack_sequences(docs: DataFrame, args: Namespace) -> None:
    """Tokenize documents and pack them into fixed-length training sequences."""
    encoder = tokens.Encoder(args.tokenizer)
    seq_len = args.window
    pieces = tokens.tokenize_into_pieces(
        docs, encoder, args.end_id, seq_len, keep=[args.order]
    )
    packed = packing.pack_pieces(pieces, seq_len, order=[args.order, "start"])
    packing.assemble_sequences(packed, args.pad_id, seq_len).write.parquet(args.to)


def _shard_documents(docs: DataFrame, args: Namespace) -> None:
    """Shuffle documents deterministically and write one directory per shard."""
    sharding.write_shards(sharding.assign_shards(docs, args.shards), args.to)
