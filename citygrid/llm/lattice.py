"""Document likelihood under a subword lattice: every way to cut a text into pieces counts."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citygrid.llm.texts import is_fold, read_documents, slices
from citygrid.llm.training_order import SPLIT_PATTERN, default_vocabulary, load_ranks
from citygrid.session import materialize

# So many of the commonest words are looked up inside the tasks; all others are joined.
COMMON_WORDS = 200_000
WORDS_AT_ONCE = 200_000
SMOOTHING = 0.5
# What each known word's count gives up to words never seen.
DISCOUNT = 0.6


class Lattice:
    """Sums the probabilities of all ways to cut a word into scored pieces, for many words at once.

    ``scores`` (log10 by piece) must hold every single byte, so that each position can be reached.
    Pieces of more than ``longest`` bytes are left out. They are kept as a tree of their prefixes:
    one row per prefix that can go on, one column per next byte and one for a word's end.
    """

    END = 256

    def __init__(self, scores: dict[bytes, float], longest: int) -> None:
        pieces = [piece for piece in scores if len(piece) <= longest]
        prefixes = {piece[:size] for piece in pieces for size in range(1, len(piece) + 1)}
        inner = {b""} | {prefix[:-1] for prefix in prefixes}
        nodes = {prefix: node for node, prefix in enumerate(sorted(inner) + sorted(prefixes - inner))}
        self.inner = len(inner)
        self.parents = np.array([nodes[prefix[:-1]] for prefix in prefixes], np.int32)
        self.bytes = np.array([prefix[-1] for prefix in prefixes], np.int32)
        self.children = np.array([nodes[prefix] for prefix in prefixes], np.int32)
        self.scores = np.full(len(nodes), -np.inf)
        self.scores[[nodes[piece] for piece in pieces]] = [scores[piece] * math.log(10) for piece in pieces]

    def tree(self) -> np.ndarray:
        """The node after each node and byte, 0 for none. Large, so each task fills its own."""
        tree = np.zeros((self.inner, self.END + 1), np.int32)
        tree[self.parents, self.bytes] = self.children
        return tree

    def log10(self, words: pa.Array, tree: np.ndarray) -> np.ndarray:
        """log10 of the summed probability of each word.

        Forward recursion in log space: what reaches a position is the sum over the pieces that end
        there. The words are laid out by position, longest word first: all first bytes, then all
        second bytes, and so on, so that one step serves a position of all words.
        """
        if not len(words):
            return np.zeros(0)
        words = words.cast(pa.binary())
        offsets = np.frombuffer(words.buffers()[1], np.int32)[words.offset:words.offset + len(words) + 1]
        order = np.argsort(offsets[:-1] - offsets[1:], kind="stable")
        first, size = offsets[:-1][order], np.diff(offsets)[order]
        # How many words reach each position, their ends included, and where that position begins.
        width = len(words) - np.searchsorted(size[::-1], np.arange(size[0] + 1))
        begin = np.concatenate([[0], np.cumsum(width)])
        position = np.repeat(np.arange(len(width)), width)
        word = np.arange(begin[-1]) - begin[position]
        text = np.full(begin[-1], self.END, np.int32)
        inside = position < size[word]
        text[inside] = np.frombuffer(words.buffers()[2] or b"", np.uint8)[(first[word] + position)[inside]]

        # Every piece found anywhere: where it starts, where it ends and its score.
        found = []
        start = at = np.flatnonzero(inside)
        node = np.zeros(len(at), np.int32)
        while len(at):
            node = tree[node, text[at]]
            at = at + width[position[at]]
            hit = self.scores[node] > -np.inf
            found.append((start[hit], at[hit], self.scores[node[hit]]))
            on = (node > 0) & (node < self.inner)
            start, at, node = start[on], at[on], node[on]
        starts, ends, scores = map(np.concatenate, zip(*found)) if found else [np.zeros(0, int)] * 3
        by_end = np.argsort(ends, kind="stable")
        starts, scores = starts[by_end], scores[by_end]
        piece = np.concatenate([[0], np.cumsum(np.bincount(ends, minlength=begin[-1]))])

        forward = np.zeros(begin[-1])
        for a, b in zip(begin[1:-1], begin[2:]):
            here = slice(piece[a], piece[b])
            forward[a:b] = np.logaddexp.reduceat(forward[starts[here]] + scores[here], piece[a:b] - piece[a])
        sums = np.empty(len(words))
        sums[order] = forward[begin[size] + np.arange(len(words))] / math.log(10)
        return sums


def lattice_log10(text: bytes, scores: dict[bytes, float], longest: int) -> float:
    """log10 of the summed probability of all ways to cut one text into pieces of ``scores``."""
    lattice = Lattice(scores, longest)
    return float(lattice.log10(pa.array([text], pa.binary()), lattice.tree())[0])


def words_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct lower-cased words of some texts, and for each occurrence the number of its word
    and of its text."""
    split = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    words, rows = split.flatten(), pc.list_parent_indices(split)
    filled = pc.greater(pc.binary_length(words), 0)
    coded = words.filter(filled).dictionary_encode()
    return coded.dictionary.cast(pa.binary()), coded.indices.to_numpy(), rows.filter(filled).to_numpy()


def word_counts(docs: DataFrame) -> DataFrame:
    """``word, n``: every distinct word and how often documents that are not held out have it."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = pa.table({"word": pa.array([], pa.binary()), "n": pa.array([], pa.int64())})
        parts = [seen]
        for batch in slices(batches, "text", 4 << 20):
            words, codes, rows = words_of(batch["text"])
            learnt = ~pc.fill_null(batch["held_out"], False).to_numpy(zero_copy_only=False)
            parts.append(pa.table({"word": words, "n": np.bincount(codes[learnt[rows]], minlength=len(words))}))
            if sum(map(len, parts[1:])) >= WORDS_AT_ONCE:
                parts = [_added_up(parts)]
                if len(parts[0]) >= WORDS_AT_ONCE:
                    yield from parts[0].to_batches()
                    parts = [seen]
        yield from _added_up(parts).to_batches()

    return (docs.select("text", "held_out").mapInArrow(counted, "word binary, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


def _added_up(parts: list[pa.Table]) -> pa.Table:
    return pa.concat_tables(parts).group_by("word").aggregate([("n", "sum")]).rename_columns(["word", "n"])


def piece_scores(words: DataFrame, ranks: dict[bytes, int]) -> tuple[dict[bytes, float], float]:
    """log10 probability of each vocabulary piece, and that of a word's end.

    Pieces are counted in the tokenizer's own cuts, once per distinct word of the training texts
    whatever its frequency: the lattice has to explain new words, and those resemble the many rare
    ones. Counts are smoothed, so every piece keeps some probability. The result is as large as
    the vocabulary, whatever the corpus.
    """
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tiktoken.Encoding("pieces", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        used = np.zeros(len(ranks) + 1, np.int64)
        for batch in batches:
            for word in batch["word"].to_pylist():
                for piece in encoding.encode_ordinary(" " + word.decode("utf-8", "replace")):
                    used[piece] += 1
            used[-1] += len(batch["word"])
        found = np.flatnonzero(used)
        yield pa.record_batch([pa.array(found), pa.array(used[found])], ["piece", "n"])

    counted = (words.filter("n > 0").select("word").mapInArrow(pieces, "piece long, n long")
               .groupBy("piece").agg(F.sum("n").alias("n")).toArrow())
    counts = np.full(len(ranks) + 1, SMOOTHING)
    counts[counted["piece"].to_numpy()] += counted["n"].to_numpy()
    scores = np.log10(counts / counts.sum()).tolist()
    return {piece: scores[rank] for piece, rank in ranks.items()}, scores[-1]


def score_documents(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Score whole texts with a model learnt from the rows where ``held_out`` is false.

    Words are lower-cased (A-Z) runs of non-space characters. No piece spans two words, so a text's
    probability is the product of its words' lattice sums and the end's probability, and each
    distinct word is summed once. Besides the vocabulary's pieces, a word of the training texts is
    an arc of its own over the whole word: its discounted share of all tokens is added to the sum
    over the pieces, which gets the share that the discounts free. Common words are scored inside
    the tasks and the rest joined with the full word table. Returns per row ``doc_id, held_out, n_tokens`` (words and one end),
    ``n_known`` (tokens seen in training), ``train_tokens, base_score`` (log10 under smoothed word
    counts) and ``score`` (log10 under the lattice). A null or empty text is its end alone.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), "held_out")
    counts = materialize(word_counts(docs))
    ends = docs.filter("not held_out").count()
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count_if(F.col("n") > 0).alias("v")).first()
    tokens, distinct = total["n"] + ends, total["v"] + (ends > 0)
    scores, word_end = piece_scores(counts, ranks)
    # Lower-cased words hold no piece with a capital.
    lattice = Lattice({piece: score for piece, score in scores.items() if piece == piece.lower()}, max(map(len, ranks)))
    room = math.log10(tokens + SMOOTHING * (distinct + 1))
    freed = math.log10(DISCOUNT * distinct / tokens) if tokens else 0.0
    end_score = math.log10((ends - DISCOUNT) / tokens) if ends else word_end

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = lattice.tree()
        for batch in slices(batches, "word", 1 << 20):
            n = batch["n"].to_numpy()
            spaced = pc.binary_join_element_wise(pa.scalar(b" "), batch["word"], pa.scalar(b""))
            marginal = freed + word_end + lattice.log10(spaced, tree)
            known = n > 0
            marginal[known] = np.log10((n[known] - DISCOUNT) / tokens + 10 ** marginal[known])
            yield pa.record_batch([batch["word"], batch["n"], pa.array(marginal)], ["word", "n", "lattice"])

    words = materialize(counts.mapInArrow(summed, "word binary, n long, lattice double")
                        .withColumn("base", F.log10(F.col("n") + SMOOTHING) - room))
    common = words.orderBy(F.desc("n"), "word").limit(COMMON_WORDS).toArrow()
    end_base = math.log10(ends + SMOOTHING) - room
    lines = docs.mapInArrow(_document_lines(common, ends, end_base, end_score), LINE_SCHEMA)
    table = words.select("word", F.col("n").alias("seen"), "base", "lattice")
    joined = lines.join(table, "word", "left")

    def with_rare(value: str, rare: Column) -> Column:
        return F.sum(F.col(value) + F.coalesce(F.col("times") * rare, F.lit(0))).alias(value)

    return (joined.groupBy("row")
            .agg(F.max("doc_id").alias("doc_id"), F.max("held_out").alias("held_out"), F.sum("n_tokens").alias("n_tokens"),
                 with_rare("n_known", (F.col("seen") > 0).cast("long")), F.lit(tokens).cast("long").alias("train_tokens"),
                 with_rare("base_score", F.col("base")), with_rare("score", F.col("lattice")))
            .drop("row"))


LINE_SCHEMA = ("row long, word binary, times long, doc_id long, held_out boolean, n_tokens long, n_known long, "
               "base_score double, score double")


def _document_lines(common: pa.Table, ends: int, end_base: float, end_score: float):
    """A task function: per document one line with the sums over its common words, and one line for
    each of its other words. The first kind carries its row number as key, led by a space, which
    no word has: these lines match nothing and spread evenly."""
    names = [field.split()[0] for field in LINE_SCHEMA.split(", ")]

    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 33
        lookup = common["word"].combine_chunks()
        # The last entry stands for all words that are not common.
        known, base, score = (np.append(values, 0) for values in (
            common["n"].to_numpy() > 0, common["base"].to_numpy(), common["lattice"].to_numpy()))
        for batch in slices(batches, "text", 4 << 20):
            count = len(batch)
            words, codes, rows = words_of(batch["text"])
            place = pc.fill_null(pc.index_in(words, lookup), len(lookup)).to_numpy()[codes]
            sums = [np.bincount(rows, values[place], count) for values in (known, base, score)]
            numbers = np.arange(row, row + count)
            yield pa.record_batch([
                pa.array(numbers), pa.array([b" %d" % number for number in numbers], pa.binary()),
                pa.array(np.zeros(count, np.int64)), batch["doc_id"], batch["held_out"],
                pa.array(np.bincount(rows, minlength=count) + 1), pa.array(sums[0].astype(np.int64) + (ends > 0)),
                pa.array(sums[1] + end_base), pa.array(sums[2] + end_score)], names)
            rare = place == len(lookup)
            pairs, times = np.unique(rows[rare].astype(np.int64) << 32 | codes[rare], return_counts=True)
            none, zeros = pa.nulls(len(pairs)), np.zeros(len(pairs), np.int64)
            yield pa.record_batch([
                pa.array(row + (pairs >> 32)), words.take(pa.array(pairs & 0xFFFFFFFF)), pa.array(times),
                none.cast(pa.int64()), none.cast(pa.bool_()), pa.array(zeros), pa.array(zeros),
                pa.array(zeros.astype(float)), pa.array(zeros.astype(float))], names)
            row += count

    return lines


def run_score(spark: SparkSession, folder: str) -> DataFrame:
    """How likely is each document's text under a model learnt from four fifths of the corpus?"""
    docs = read_documents(spark, folder).select("doc_id", "text", is_fold(F.col("doc_id"), 5).alias("held_out"))
    return score_documents(docs, load_ranks(default_vocabulary()))
