"""Document fingerprints as Merkle trees: equal roots mean equal texts, branches locate edits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from citygrid.llm.texts import once

# A fingerprint shows so many digits of each leaf's digest; the root covers all of them.
LEAF_DIGITS = 12
# One in so many words starts a leaf, chosen by its hash; no leaf has more characters than the second.
WORDS_PER_LEAF = 4
LEAF_CHARACTERS = 200
# Words end at white space. Thai, Lao, Burmese, Khmer, Chinese and Japanese are written without
# spaces, so there each character is a word.
WORD_END = r"(?<=[\s\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u2E80-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}])"


def _passages(section: Column) -> Column:
    """The section cut after sentences, before words that their hash selects, and at a full leaf.

    The words themselves set the cuts, so that an edit changes only the leaves around it, also in
    text without punctuation. Cuts are marked by a zero character; those of the text are escaped.
    """
    escaped = F.replace(F.replace(section, F.lit("\1"), F.lit("\1\1")), F.lit("\0"), F.lit("\1\2"))
    marked = F.transform(F.split(escaped, WORD_END), lambda word, i: F.when(
        (i > 0) & (word != "") & (F.pmod(F.xxhash64(word), F.lit(WORDS_PER_LEAF)) == 0),
        F.concat(F.lit("\0"), word)).otherwise(word))
    return F.flatten(F.transform(F.split(F.array_join(marked, ""), r"\x00|(?<=[.!?] )"), lambda part: F.when(
        F.length(part) > LEAF_CHARACTERS, F.split(part, rf"(?s)(?<=\G.{{{LEAF_CHARACTERS}}})")).otherwise(F.array(part))))


def fingerprint(text: Column) -> Column:
    """``root:leaf.leaf/leaf..`` with a slash between sections.

    A section is a line with its line break; its leaves are the line's passages. Nothing of the
    text is left out. The root is the SHA-256 of the sections' digests, and each of these that of
    its leaves' digests, all in full, so equal roots mean equal texts. Only the leaves are shortened.
    A null text counts as empty.
    """
    tree = F.transform(F.split(F.coalesce(text, F.lit("")), r"(?<=\n)"), lambda section: F.transform(
        _passages(section), lambda passage: F.sha2(passage, 256)))

    def written(sections: Column) -> Column:
        branches = F.transform(sections, lambda leaves: F.sha2(F.array_join(leaves, ""), 256))
        short = F.transform(sections, lambda leaves: F.array_join(
            F.transform(leaves, lambda leaf: F.substring(leaf, 1, LEAF_DIGITS)), "."))
        return F.concat_ws(":", F.sha2(F.array_join(branches, ""), 256), F.array_join(short, "/"))

    return once(tree, written)


def _leaves(print_: Column) -> Column:
    return F.array_distinct(F.split(F.substring_index(print_, ":", -1), "[./]"))


def likeness(a: Column, b: Column) -> Column:
    """Share of distinct leaves that two fingerprints have in common, of the larger one's: 0 to 1."""
    return once(F.struct(_leaves(a).alias("a"), _leaves(b).alias("b")), lambda leaves: (
        F.size(F.array_intersect(leaves["a"], leaves["b"])) / F.greatest(F.size(leaves["a"]), F.size(leaves["b"]))))


def edited_sections(a: Column, b: Column) -> Column:
    """Numbers, from zero, of the sections of ``a`` that ``b`` does not have anywhere."""
    ours, theirs = (F.split(F.substring_index(p, ":", -1), "/") for p in (a, b))
    return once(F.array_except(ours, theirs), lambda missing: F.filter(
        F.transform(ours, lambda section, i: F.when(F.array_contains(missing, section), i)), lambda i: i.isNotNull()))
