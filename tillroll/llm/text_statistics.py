"""Column expressions for text statistics, computed independently for each row."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    coalesce,
    concat_ws,
    get,
    greatest,
    least,
    length,
    lit,
    octet_length,
    regexp_count,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

from tillroll.functions.binding import let
from tillroll.llm.words import WORD_PATTERN, split_words

SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 3


def compute_text_statistics(text: Column) -> Column:
    """Return a struct of long counts, all 0 for a null or empty text.

    The fields are `n_words`, `n_distinct_words`, `word_chars` (code points in words), `n_symbols`, `n_capitals`,
    `n_digits`, `n_exclamations`, `n_lines` (non-blank lines), `n_dup_lines` (non-blank lines that duplicate an earlier
    one) and `n_repeat_words` (words covered by a trigram that occurs more than once in the text).
    """
    text = coalesce(text, lit(""))

    def build_statistics(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_distinct_words": size(array_distinct(words)),
            "n_lines": size(lines),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_digits": regexp_count(text, lit("[0-9]")),
            "n_exclamations": octet_length(text)
            - octet_length(replace(text, lit("!"))),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(
        split_words(text),
        lambda words: let(
            non_blank_lines, lambda lines: build_statistics(words, lines)
        ),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words in repeated n-grams. Sorting by a 64-bit hash makes duplicates adjacent in O(n log n) time."""

    def hash_ngram(word: Column, index: Column) -> Column:
        next_words = (words[index + offset] for offset in range(1, REPEAT_WINDOW))
        return struct(xxhash64(word, *next_words).alias("hash"), index.alias("start"))

    def find_duplicate_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            return (ngram.hash == get(ngrams, index - 1).hash) | (
                ngram.hash == get(ngrams, index + 1).hash
            )

        return sort_array(F.filter(ngrams, is_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, index: least(
                start - get(starts, index - 1), lit(REPEAT_WINDOW)
            ),
        )
        return aggregate(increments, lit(0), lambda total, count: total + count)

    first_words = F.slice(words, 1, greatest(size(words) - REPEAT_WINDOW + 1, lit(0)))
    return let(
        let(sort_array(transform(first_words, hash_ngram)), find_duplicate_starts),
        count_covered_words,
    )
