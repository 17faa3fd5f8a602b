"""Segmenting words into pieces on a relational lattice, with built-in functions only.

A word's substrings up to the longest piece are joined to the piece table. The matches, its edges,
are grouped by word, and the Viterbi recursion is folded over them: for each position the best edge
that ends there, given the best edges before it. Those are then followed back from the word's end.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_max,
    broadcast,
    col,
    collect_list,
    element_at,
    explode,
    flatten,
    length,
    lit,
    posexplode,
    reverse,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from tillhouse.llm.columns import let
from tillhouse.llm.piece_model import PieceModel


def segment_words(words: DataFrame, model: PieceModel) -> DataFrame:
    """The `ids` for each `word_id`. Every `word` has an id of its own and is not empty.

    If the words are partitioned by `word_id`, no edge is shuffled.
    """

    def windows(data: Column) -> Column:
        starts = sequence(lit(1), length(data))
        return transform(starts, lambda start: substring(data, start, model.longest))

    each_window = posexplode(let(col("word").cast("binary"), windows)).alias(
        "start", "window"
    )
    substrings = (
        words.select("word_id", each_window)
        .withColumn("length", explode(sequence(lit(1), length("window"))))
        .selectExpr(
            "word_id", "start + length AS end", "substring(window, 1, length) AS piece"
        )
    )
    # The model's vocabulary bounds this table.
    pieces = words.sparkSession.createDataFrame(model.pieces)
    edges_by_end = sort_array(collect_list(struct("end", "edges")))["edges"]
    return (
        substrings.join(broadcast(pieces.select("piece", "number")), "piece")
        # The edges that end at one position are the longest of them and its suffixes.
        .groupBy("word_id", "end")
        .agg(F.max("number").alias("number"))
        .join(broadcast(pieces.select("number", "edges")), "number")
        .groupBy("word_id")
        .agg(let(edges_by_end, lambda lattice: _best_path(lattice, model)).alias("ids"))
    )


def _best_path(lattice: Column, model: PieceModel) -> Column:
    """The ids on the best path, from an array that holds for each byte the edges that end there."""

    def trace_back(best: Column) -> Column:
        def follow(ends: Column, position: Column) -> Column:
            is_on_path = position == element_at(ends, -1)
            start = position - best[position].length
            return when(is_on_path, array_append(ends, start)).otherwise(ends)

        last = size(lattice)
        backwards = sequence(last, lit(1))
        ends = let(
            backwards,
            lambda positions: _fold_in_blocks(positions, last, follow, model.longest),
        )
        return transform(F.slice(reverse(ends), 2, last), lambda end: best[end].id)

    def extend(best: Column, edges: Column) -> Column:
        return array_append(best, choose(best, edges))

    beginning = (
        lattice[0][0] if model.is_bpe else lattice[0][0].withField("score", lit(0.0))
    )
    choose = _best_bpe_edge if model.is_bpe else _best_unigram_edge
    return let(_fold_in_blocks(lattice, beginning, extend, model.longest), trace_back)


def _best_unigram_edge(best: Column, edges: Column) -> Column:
    """For a unigram model: the edge that ends the best path, with that whole path's score."""

    def with_path(edge: Column) -> Column:
        return edge.withField(
            "score", element_at(best, -edge.length).score + edge.score
        )

    return array_max(transform(edges, with_path))


def _best_bpe_edge(best: Column, edges: Column) -> Column:
    """For a BPE model: the longest edge whose left part is still free when its turn comes."""

    def is_made(edge: Column) -> Column:
        place = element_at(best, -edge.right_length).place
        return (edge.first_place <= place) & (place <= edge.last_place)

    return F.filter(edges, is_made)[0]


def _fold_in_blocks(
    items: Column, first: Column, step: Callable[[Column, Column], Column], block: int
) -> Column:
    """The array that begins with `first` and that `step` may extend once for each item.

    Appending copies the array. So a step sees only what its own block of items and the one before
    appended, which keeps words of any length cheap.
    """

    def next_block(done: Column, start: Column) -> Column:
        before = element_at(done, -1)
        grown = aggregate(F.slice(items, start, block), before, step)
        return array_append(done, F.slice(grown, size(before) + 1, block))

    starts = sequence(lit(1), size(items), lit(block))
    return flatten(aggregate(starts, array(array(first)), next_block))
