"""Identify languages by cross-parsing (Ziv and Merhav 1993).

A text is greedily parsed into the longest phrases that occur in a language's sample, using the sample's suffix
automaton at one transition per byte. The phrase count times the log of the sample length estimates the text's cross
entropy, and the language with the lowest estimate is predicted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from throngmeter.llm.batches import (
    bounds,
    to_list_array,
    positions_within_groups,
    to_struct_array,
    text_bytes,
    make_text_udf,
)
from throngmeter.llm.corpus import in_fold, read_corpus_table, sanitize_text
from throngmeter.llm.joins import broadcast_if_small
from throngmeter.operators.ranking import top_k_per_group
from throngmeter.operators.sizes import repartition_if_small
from throngmeter.sources.scratch import materialize

UNDETERMINED = "und"
#: Models with more transitions are rejected: every executor holds the automata, at up to three per sample byte.
MAX_TRANSITIONS = 20_000_000
#: Chunk size for vectorized parsing. Each chunk starts a new phrase, which affects all languages equally.
TEXT_CHUNK_BYTES = 256
#: Odds ratio used in the score: one fewer phrase makes a language this many times more likely.
PHRASE_ODDS = 8.0
MODEL_SCHEMA = "lang string, sample_bytes bigint, origins array<int>, symbols array<int>, targets array<int>"
PREDICTION_TYPE = "struct<lang_pred: string, score: double, phrase_bytes: double>"
_TRANSITION_COLUMNS = ("origins", "symbols", "targets")
_SPACE, _PADDING = 0x20, 0xFF


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _chunk_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts as padded chunks of ``TEXT_CHUNK_BYTES``, one per row, and the chunk count per text.

    Texts are lowercased, and each run of ASCII non-letters is collapsed to one space.
    """
    data, offsets = text_bytes(pc.utf8_lower(texts))
    is_letter = (data >= 0x80) | ((data >= ord("a")) & (data <= ord("z")))
    follows_letter = np.concatenate([[False], is_letter])
    follows_letter[offsets] = False
    keep_mask = is_letter | follows_letter[:-1]
    sizes = np.diff(offsets - np.searchsorted(np.flatnonzero(~keep_mask), offsets))
    counts = -(-sizes // TEXT_CHUNK_BYTES)
    chunk_sizes = np.minimum(
        np.repeat(sizes, counts) - positions_within_groups(counts) * TEXT_CHUNK_BYTES,
        TEXT_CHUNK_BYTES,
    )
    chunks = np.full((len(chunk_sizes), TEXT_CHUNK_BYTES), _PADDING, np.uint8)
    chunks[np.arange(TEXT_CHUNK_BYTES) < chunk_sizes[:, None]] = np.where(
        is_letter, data, _SPACE
    )[keep_mask]
    return chunks, counts


def build_suffix_automaton(sample: bytes) -> list[dict[int, int]]:
    """Build the suffix automaton of ``sample`` and return each state's transitions. State 0 is the initial state."""
    transitions = [{}]
    suffix_links = [-1]
    lengths = [0]
    last = 0
    for symbol in sample:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_links.append(0)
        lengths.append(lengths[state] + 1)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol] = last
            state = suffix_links[state]
        if state < 0:
            continue
        suffix_links[last] = target = transitions[state][symbol]
        if lengths[target] > lengths[state] + 1:
            clone = len(transitions)
            transitions.append(dict(transitions[target]))
            suffix_links.append(suffix_links[target])
            lengths.append(lengths[state] + 1)
            suffix_links[target] = suffix_links[last] = clone
            while state >= 0 and transitions[state].get(symbol) == target:
                transitions[state][symbol] = clone
                state = suffix_links[state]
    return transitions


def _train_language(group: pa.Table, sample_bytes: int) -> pa.Table:
    """Build a language's automaton from random chunks, sampled round-robin so that no long text dominates."""
    chunks, chunk_counts = _chunk_texts(group.sort_by("text")["text"].combine_chunks())
    text_indices = np.repeat(np.arange(len(chunk_counts)), chunk_counts)
    shuffled = np.lexsort(
        (np.random.default_rng(0).random(len(text_indices)), text_indices)
    )
    interleaved = chunks[
        shuffled[np.argsort(positions_within_groups(chunk_counts), kind="stable")]
    ]
    sample = interleaved[interleaved != _PADDING][:sample_bytes].tobytes()
    transitions = [
        (state, *edge)
        for state, edges in enumerate(build_suffix_automaton(sample))
        for edge in edges.items()
    ]
    columns = [
        to_list_array(column, [len(transitions)])
        for column in np.array(transitions, np.int32).T.copy()
    ]
    return pa.table(
        [group["lang"][:1], [len(sample)], *columns],
        ["lang", "sample_bytes", *_TRANSITION_COLUMNS],
    )


def count_phrases(
    byte_matrix: np.ndarray,
    origins: np.ndarray,
    symbols: np.ndarray,
    targets: np.ndarray,
) -> np.ndarray:
    """Count the phrases in each column of ``byte_matrix``, given the transitions of a suffix automaton.

    In the dense transition table, a missing transition leads to a restart state: a copy of the state that the root
    reaches on the same byte. Restart states are numbered last, so reaching one marks the start of a new phrase.
    """
    alphabet = np.flatnonzero(np.bincount(symbols))
    width = len(alphabet) + 2
    num_states = int(targets.max()) + 1
    byte_to_column = np.zeros(256, np.int32)
    byte_to_column[_PADDING], byte_to_column[alphabet] = 1, np.arange(2, width)
    table = np.tile(
        np.arange(num_states, num_states + width, dtype=np.int32),
        (num_states + width, 1),
    )
    table[:, 1] = 0
    table[origins, byte_to_column[symbols]] = targets
    table[num_states + 2 :] = table[table[0, 2:]]
    # The restart state for unknown bytes has no transitions, so starting there counts the first phrase.
    state = np.full(byte_matrix.shape[1], num_states, np.int32)
    phrase_counts = np.zeros(byte_matrix.shape[1], np.int32)
    for byte_row in byte_matrix:
        state = table.take(state * np.int64(width) + byte_to_column.take(byte_row))
        phrase_counts += state >= num_states
    return phrase_counts


def train_languages(
    labeled_docs: DataFrame, sample_texts: int = 500, sample_bytes: int = 1 << 16
) -> DataFrame:
    """Train on the ``text`` and ``lang`` columns and return a model table with one automaton per language.

    Each language is trained on at most ``sample_bytes``, sampled from up to ``sample_texts`` distinct texts that are
    selected by hash. Rows with a null ``lang`` or no letters are ignored.
    """
    text = sanitize_text()
    lang = F.col("lang").cast("string")
    texts = labeled_docs.filter(lang.isNotNull() & _has_letter(text)).select(
        lang, text.alias("text")
    )
    with_hash = texts.withColumn("lot", F.xxhash64("text"))
    hashes = materialize(with_hash.select("lang", "lot").distinct())
    sample_keys = materialize(top_k_per_group(hashes, ["lang"], sample_texts, ["lot"]))
    samples = (
        with_hash.join(broadcast_if_small(sample_keys), ["lang", "lot"], "left_semi")
        .distinct()
        .groupBy("lang")
    )
    automata = samples.applyInArrow(
        lambda group: _train_language(group, sample_bytes), MODEL_SCHEMA
    )
    return materialize(
        automata.join(hashes.groupBy("lang").agg(F.count("*").alias("texts")), "lang")
    )


def _load_automata(model: pa.Table) -> Iterator[tuple[float, list[np.ndarray]]]:
    """Yield each language's per-phrase cost, normalized by the maximum, and its transitions."""
    costs = [math.log(size + 1) for size in model["sample_bytes"].to_pylist()]
    for row, cost in enumerate(costs):
        yield cost / max(costs), [
            model[name][row].values.to_numpy() for name in _TRANSITION_COLUMNS
        ]


def predict_language(model: DataFrame, text: Column | str = "text") -> Column:
    """Predict the text's language as a struct of ``lang_pred``, a confidence ``score`` (0 to 1) and ``phrase_bytes``.

    ``phrase_bytes`` is the mean phrase length for the predicted language, which is near 1 for an unseen script.
    Ties are broken by most training texts, then by language name. If the text is null or has no letters, or the
    model is empty, the prediction is ``und`` with both metrics set to 0.
    """
    if (model.agg(F.sum(F.size("origins"))).first()[0] or 0) > MAX_TRANSITIONS:
        raise ValueError(
            f"the model has over {MAX_TRANSITIONS} arcs; train it with a smaller sample_bytes"
        )
    table = model.toArrow().sort_by([("texts", "descending"), ("lang", "ascending")])
    if not len(table):
        return F.struct(F.lit(UNDETERMINED), F.lit(0.0), F.lit(0.0)).cast(
            PREDICTION_TYPE
        )
    labels = [*table["lang"].to_pylist(), UNDETERMINED]
    automata = model.sparkSession.sparkContext.broadcast(list(_load_automata(table)))

    def predict(texts: pa.Array) -> pa.Array:
        chunks, chunk_counts = _chunk_texts(texts)
        byte_matrix = chunks.T.copy()
        offsets = bounds(chunk_counts)
        text_sizes = np.diff(
            bounds(np.count_nonzero(chunks != _PADDING, axis=1))[offsets]
        )
        phrase_counts = np.array(
            [
                np.diff(bounds(count_phrases(byte_matrix, *transitions))[offsets])
                for _, transitions in automata.value
            ]
        )
        costs = phrase_counts * np.array([[cost] for cost, _ in automata.value])
        label_ids = costs.argmin(axis=0)
        scores = 1 / np.power(PHRASE_ODDS, costs.min(axis=0) - costs).sum(axis=0)
        return to_struct_array(
            lang_pred=pa.array(labels).take(
                np.where(chunk_counts > 0, label_ids, len(labels) - 1)
            ),
            score=np.where(chunk_counts > 0, scores, 0.0),
            phrase_bytes=text_sizes
            / np.maximum(phrase_counts[label_ids, np.arange(len(texts))], 1),
        )

    sanitized = sanitize_text(text)
    return make_text_udf(predict, PREDICTION_TYPE)(
        F.when(_has_letter(sanitized), sanitized).otherwise("")
    )


def filter_by_language_confidence(
    docs: DataFrame,
    model: DataFrame,
    min_score: float = 0.4,
    min_phrase_bytes: float = 1.5,
) -> DataFrame:
    """Keep the rows whose prediction meets both the ``min_score`` and ``min_phrase_bytes`` thresholds.

    This drops texts that have no letters, match three languages equally well, or match none, even if the model has
    few languages. An empty model cannot score texts, so it drops only those without letters.
    """
    if model.isEmpty():
        return docs.filter(_has_letter(sanitize_text()))
    pred = predict_language(model)
    return repartition_if_small(docs).filter(
        (pred.score >= min_score) & (pred.phrase_bytes >= min_phrase_bytes)
    )


def run_language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Train on three quarters of the documents and predict the language of every document."""
    docs = read_corpus_table(spark, folder, "documents")
    held_out = in_fold(2, 4)
    prediction = predict_language(train_languages(docs.filter(~held_out)))
    predicted = repartition_if_small(docs).select(
        "doc_id", held_out.alias("held_out"), prediction.alias("prediction")
    )
    return predicted.select("doc_id", "held_out", "prediction.*")
