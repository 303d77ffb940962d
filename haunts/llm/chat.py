"""Convert free-form chat transcripts into canonical training text."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    arrays_zip,
    arrow_udf,
    asc,
    bool_and,
    coalesce,
    col,
    concat,
    concat_ws,
    desc,
    first,
    flatten,
    inline,
    last,
    length,
    lit,
    regexp_replace,
    size,
    struct,
    transform,
    when,
)

from haunts.functions.arrays import collect_in_order
from haunts.llm.frames import broadcast_if_small, let, quoted, with_struct_fields
from haunts.llm.kernels import transcripts
from haunts.plans.scratch import materialize

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

_TURNS_TYPE = pa.list_(pa.struct({"role": pa.string(), "text": pa.string()}))
_SPAN_ACCUMULATOR_SCHEMA = (
    "struct<length: long, spans: array<struct<start: long, stop: long>>>"
)
_KEY, _LINK = "_transcript", "_link"
_VALUES_PER_CONTEXT = 10


@dataclass(frozen=True)
class TranscriptModel:
    """A hidden Markov model whose states encode a line's role and whether it starts a turn.

    Features are the line's speaker marker, its consistency with the rest of the transcript, blank lines, code fences,
    and line and paragraph lengths. The prior covers common role names and assumes that speakers alternate. Fitting
    learns corpus-specific conventions, which matters when markers are anonymous, missing or quoted.
    """

    counts: list[np.ndarray] = field(default_factory=transcripts.prior_counts)

    @classmethod
    def fit(cls, examples: DataFrame, by: str | None = None) -> TranscriptModel:
        """Fit on all ``examples``, whose ``turns`` are arrays of ``role`` and raw ``text``, including any markers.

        The transcript is the texts joined by newlines. Examples with a null or unknown role are skipped.
        If ``by`` is set, examples are split into parts as in ``parse``, and their parts are counted as one transcript.
        """

        @arrow_udf("long")
        def last_state_udf(parts: pa.Array) -> pa.Array:
            return pa.array(
                [transcripts.last_state(turns.as_py()) for turns in parts], pa.int64()
            )

        def get_last_states(parts: DataFrame) -> DataFrame:
            return parts.select(
                _KEY, "part", last_state_udf("turns").alias("last_state")
            )

        def compute_counts(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            tables = [np.zeros(shape, np.int64) for shape in transcripts.TABLE_SHAPES]
            for batch in batches:
                for turns, context in zip(batch["turns"], batch[_LINK].to_pylist()):
                    transcripts.accumulate_counts(
                        turns.as_py(), tables, transcripts.link_of(context)
                    )
            for index, table in enumerate(tables):
                cells = np.flatnonzero(table)
                yield pa.record_batch(
                    {
                        "table": np.full(len(cells), index),
                        "cell": cells,
                        "count": table.flat[cells],
                    }
                )

        model = cls()
        with_context = _add_part_context(
            examples, by, array_join("turns.text", "\n", ""), get_last_states
        )
        partial_counts = with_context.select("turns", _LINK).mapInArrow(
            compute_counts, "table long, cell long, count long"
        )
        for table, cell, count in (
            partial_counts.groupBy("table", "cell").sum("count").collect()
        ):
            model.counts[table].flat[cell] += count
        return model

    def parse(self, df: DataFrame, by: str | None = None) -> DataFrame:
        """Add ``turns``, an array of ``role`` and ``text``, by Viterbi decoding each row's full ``transcript``.

        A null or blank transcript has no turns. Ties between roles are broken in the order system, user, assistant.
        Rows are parsed independently, in time linear in the number of lines, without a shuffle.

        If ``by`` is set, rows with the same key form one transcript, split at turn boundaries and numbered from 0 by
        ``part``; the input is scanned several times. Each part gets its turns from the full transcript's Viterbi path.
        Parts are still parsed in parallel: only a few dozen values per part are aggregated.
        """
        with np.errstate(divide="ignore"):
            log_probs = [
                np.log(table / table.sum(axis=1, keepdims=True))
                for table in self.counts
            ]

        def apply_kernel(kernel: Callable, texts: pa.Array, contexts: pa.Array) -> list:
            contexts = map(transcripts.link_of, contexts.to_pylist())
            return [
                kernel(text.as_py(), log_probs, context)
                for text, context in zip(texts, contexts)
            ]

        @arrow_udf("array<double>")
        def part_scores_udf(texts: pa.Array, contexts: pa.Array) -> pa.Array:
            return pa.array(
                apply_kernel(transcripts.crossing, texts, contexts),
                pa.list_(pa.float64()),
            )

        @arrow_udf("array<struct<role: string, text: string>>")
        def parse_udf(texts: pa.Array, contexts: pa.Array) -> pa.Array:
            return pa.array(
                apply_kernel(transcripts.parse, texts, contexts), _TURNS_TYPE
            )

        with_context = _add_part_context(
            df,
            by,
            col("transcript"),
            lambda parts: _decode_last_states(
                parts, part_scores_udf("transcript", _LINK)
            ),
        )
        return with_context.withColumn("turns", parse_udf("transcript", _LINK)).drop(
            _LINK
        )


def render_turns(df: DataFrame) -> DataFrame:
    """Add ``text``, the ``turns`` rendered as ChatML, and ``assistant_spans``, the spans to use as training targets.

    Each span has a ``start`` and an exclusive ``stop`` as zero-based code point offsets, and covers an assistant's
    text and its end marker. Markers inside the text are escaped to prevent turn injection. Null ``turns`` render as
    an empty string, null text is treated as empty, and a null role defaults to user.
    """

    def render_turn(turn: Column) -> Column:
        role = coalesce(turn["role"], lit("user"))
        escaped = regexp_replace(
            coalesce(turn["text"], lit("")), r"<\|(im_start|im_end)\|>", "<| $1 |>"
        )
        rendered = concat(
            lit(TURN_START), role, lit("\n"), escaped, lit(f"{TURN_END}\n")
        )
        return struct((role == "assistant").alias("learnt"), rendered.alias("text"))

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        stop = acc["length"] + length(turn["text"])
        span = struct(
            (acc["length"] + len(f"{TURN_START}assistant\n")).alias("start"),
            (stop - 1).alias("stop"),
        )
        spans = when(turn["learnt"], array_append(acc["spans"], span)).otherwise(
            acc["spans"]
        )
        return struct(stop.alias("length"), spans.alias("spans"))

    def build_output(turns: Column) -> Column:
        spans = aggregate(
            turns,
            struct(lit(0), array()).cast(_SPAN_ACCUMULATOR_SCHEMA),
            accumulate_spans,
        )["spans"]
        return struct(
            concat_ws("", turns["text"]).alias("text"), spans.alias("assistant_spans")
        )

    return with_struct_fields(
        df, let(transform(coalesce("turns", array()), render_turn), build_output)
    )


def _add_part_context(
    df: DataFrame,
    by: str | None,
    text: Column,
    get_last_states: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Add each part's ``transcripts.PartContext`` as a struct column, which is null for single-part transcripts.

    ``get_last_states`` takes the other parts, whose contexts have no states yet, and returns each ``last_state``.
    """
    n_multipart = 0 if by is None else df.filter(col("part") == 1).count()
    if not n_multipart:
        return df.withColumn(_LINK, lit(None))

    @arrow_udf("struct<marker: string, ends_blank: boolean, fences: long>")
    def summarize_udf(texts: pa.Array) -> pa.Array:
        summary_type = pa.struct(
            {"marker": pa.string(), "ends_blank": pa.bool_(), "fences": pa.int64()}
        )
        return pa.array(
            [transcripts.summarize_part(part.as_py()) for part in texts], summary_type
        )

    # Wrap the key in a struct to make the joins null-safe.
    keyed = df.withColumn(_KEY, struct(quoted(by).alias("key")))
    join_keys = [_KEY, "part"]
    parts = keyed.join(
        broadcast_if_small(keyed.filter(col("part") == 1).select(_KEY), n_multipart),
        _KEY,
        "semi",
    )
    summaries = materialize(
        parts.select(*join_keys, summarize_udf(text).alias("outline"))
    ).select(*join_keys, "outline.*")
    n_values = summaries.count() * _VALUES_PER_CONTEXT

    window = Window.partitionBy(_KEY)
    preceding, following = (
        window.orderBy(order("part")).rowsBetween(Window.unboundedPreceding, -1)
        for order in (asc, desc)
    )
    context_cols = (
        first("marker", ignorenulls=True).over(preceding).alias("first_marker"),
        coalesce(last("ends_blank").over(preceding), lit(True)).alias("after_blank"),
        (F.count("marker").over(following) > 0).alias("goes_on"),
        coalesce(F.sum("fences").over(preceding), lit(0)).alias("fences_before"),
        coalesce(F.sum("fences").over(following), lit(0)).alias("fences_after"),
    )
    state_cols = (
        last("last_state", ignorenulls=True).over(preceding).alias("state_before"),
        col("last_state"),
        bool_and(col("last_state").isNotNull()).over(window).alias("all_states_known"),
    )

    def build_contexts(table: DataFrame, *fields: Column) -> DataFrame:
        return broadcast_if_small(
            materialize(table.select(*join_keys, struct(*fields).alias(_LINK))),
            n_values,
        )

    with_states = summaries.join(
        get_last_states(
            parts.join(build_contexts(summaries, *context_cols), join_keys)
        ),
        join_keys,
        "left",
    )
    return keyed.join(
        build_contexts(with_states, *context_cols, *state_cols), join_keys, "left"
    ).select(*map(quoted, df.columns), _LINK)


def _decode_last_states(parts: DataFrame, part_scores: Column) -> DataFrame:
    """Return the ``last_state`` of each non-blank part on the Viterbi path through its full transcript."""

    @arrow_udf("array<long>")
    def decode_udf(sequences: pa.Array) -> pa.Array:
        return pa.array(
            [
                transcripts.decode_last_states(seq.values.to_numpy())
                for seq in sequences
            ],
            pa.list_(pa.int64()),
        )

    scored = parts.select(_KEY, "part", part_scores.alias("scores"))
    step = when(col("scores").isNotNull(), struct("part", "scores"))
    sequences = (
        scored.groupBy(_KEY)
        .agg(collect_in_order(step, "part").alias("steps"))
        .filter(size("steps") > 0)
    )
    paths = sequences.select(
        _KEY, "steps.part", decode_udf(flatten("steps.scores")).alias("last_state")
    )
    return paths.select(_KEY, inline(arrays_zip("part", "last_state")))
