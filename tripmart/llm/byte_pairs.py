"""Byte-level BPE: texts to token ids and back, in Spark's higher-order functions.

A text is cut into words by the tokenizer's split pattern.  A word that is a token
itself has that token's id.  Any other starts as its array of single bytes, and a fold joins the
neighbours of lowest rank until no pair is a token.  While it is folded, a word is a string with one
character per token, in the order of the ranks: the smallest character is the lowest
rank, and one ``replace`` joins a pair wherever it stands.

Ranks are a literal table, read once from a one-row subquery: an array of small
maps, because a lookup in one large map would compare every key.  Most words of a
corpus are repeats.  The ``COMMON_WORDS`` most frequent ones are folded once and form a second
such table; a word outside it is folded where it stands.  That table only saves work: the ids do
not depend on what it holds.

A null text counts as empty: it has no tokens and decodes to no bytes.  A text without any space may be one very long
word; such words are folded in another way, which gives the same ids in seconds for 100,000 letters.
"""

from __future__ import annotations

import base64
import os

import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.components import store
from tripmart.llm.expressions import let
from tripmart.plans.common import input_table

# The split pattern published with the rank files; (?U) gives \s its Unicode meaning.
SPLIT_PATTERN = r"(?U)'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
RANK_FILE = "byte_bpe_50k.tiktoken"
# Words folded once for the whole corpus; at some 60 bytes each, the table stays near 24 MB.
COMMON_WORDS = 400_000
# Bytes from which on a word's pairs are listed instead of looked up anew at each join; the ids are the same.
LONG_WORD = 100
# Code points that no character may have.
SURROGATES = (0xD800, 0xE000)
# The seed of Spark's hash function, and its bits that are used.
HASH_SEED, LOW_BITS = 42, 2**31 - 1


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a rank file: a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def token_character(rank: int) -> str:
    """The character that stands for a token; characters sort as their ranks."""
    point = rank + 1
    return chr(point if point < SURROGATES[0] else point + SURROGATES[1] - SURROGATES[0])


def character_rank(character: Column) -> Column:
    point = F.ascii(character)
    return F.when(point < SURROGATES[0], point - 1).otherwise(point - 1 - SURROGATES[1] + SURROGATES[0])


def hashed_maps(entries: dict[str, str]) -> list[dict[str, str]]:
    """The entries dealt into about half as many maps, by the hash of their keys."""
    maps: list[dict[str, str]] = [{} for _ in range(max(1, len(entries) // 2))]
    for key, value in entries.items():
        maps[(xxhash.xxh64_intdigest(key.encode(), HASH_SEED) & LOW_BITS) % len(maps)][key] = value
    return maps


def find(maps: Column, key: Column) -> Column:
    """The key's value in a table of ``hashed_maps``, or null."""
    return maps[(F.xxhash64(key).bitwiseAND(LOW_BITS) % F.size(maps)).cast("int")][key]


def words_of(text: Column) -> Column:
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(SPLIT_PATTERN), F.lit(0))


def vocabulary_maps(ranks: dict[bytes, int]) -> tuple[list[dict[str, str]], list[str], list[dict[str, str]], list[str]]:
    """The tables of ``vocabulary_table``, in its column order."""
    mark = {token: token_character(rank) for token, rank in ranks.items()}
    pairs = {
        mark[token[:i]] + mark[token[i:]]: mark[token]
        for token in ranks
        for i in range(1, len(token))
        if token[:i] in ranks and token[i:] in ranks
    }
    words = {}
    for token, character in mark.items():
        try:
            words[token.decode()] = character
        except UnicodeDecodeError:
            continue  # part of a character: never a whole word
    digits = [""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        digits[rank] = token.hex()
    return hashed_maps(words), [mark[bytes([b])] for b in range(256)], hashed_maps(pairs), digits


def vocabulary_table(spark: SparkSession, ranks: dict[bytes, int]) -> DataFrame:
    """One row with the literal tables of a vocabulary.

    ``words`` gives the token character of a text that is a token, ``bytes`` that of each
    single byte, ``pairs`` that of two neighbouring tokens whose bytes together are a token, and
    ``hex`` the bytes of each rank as hexadecimal digits.

    A task builds and stores them, so that the driver holds only the ranks.
    """
    tables = spark.sparkContext.parallelize([ranks], 1).map(vocabulary_maps)
    columns = "words array<map<string,string>>, bytes array<string>, pairs array<map<string,string>>, hex array<string>"
    return store(spark.createDataFrame(tables, columns), "vocabulary")


def fold_word(word: Column, table: Column) -> Column:
    """The token characters of one word, joined pair by pair from its bytes.

    Joining every occurrence of the lowest pair at once gives the ids that joining them one by
    one gives: a token made of a joined pair and a neighbour always ranks higher than that pair.
    """
    data = word.cast("binary")
    size = F.octet_length(data)
    byte = lambda i: table["bytes"][F.conv(F.hex(F.substring(data, i, F.lit(1))), 16, 10).cast("int")]
    single = F.array_join(F.transform(F.sequence(F.lit(1), size), byte), "")

    def join_lowest(text: Column, _: Column) -> Column:
        joined = F.transform(
            F.sequence(F.lit(1), F.greatest(F.char_length(text) - 1, F.lit(1))),
            lambda i: find(table["pairs"], F.substring(text, i, F.lit(2))),
        )
        return let(
            joined,
            lambda found: let(
                F.array_min(found),
                lambda lowest: F.when(lowest.isNull(), text).otherwise(
                    F.replace(text, F.substring(text, F.array_position(found, lowest).cast("int"), F.lit(2)), lowest)
                ),
            ),
        )

    return F.aggregate(F.sequence(F.lit(2), F.greatest(size, F.lit(2))), single, join_lowest)


def fold_long_word(word: Column, table: Column) -> Column:
    """What ``fold_word`` gives, for words of any length: only pairs that a join has changed are looked up.

    The fold keeps the list of pairs that are tokens, each behind its token's character, so that the smallest
    entry is the next to join.  A pair that a join has destroyed stays listed and joins nothing.
    """
    data = word.cast("binary")
    digits = F.regexp_extract_all(F.hex(data), F.lit(".."), F.lit(0))
    single = F.array_join(F.transform(digits, lambda d: table["bytes"][F.conv(d, 16, 10).cast("int")]), "")

    def tokens_among(pairs: Column) -> Column:
        listed = F.transform(F.array_distinct(pairs), lambda pair: F.concat(find(table["pairs"], pair), pair))
        return F.filter(listed, lambda entry: entry.isNotNull())

    def state(text: Column, pairs: Column) -> Column:
        return F.struct(text.alias("text"), pairs.alias("pairs"))

    def join_next(held: Column, _: Column) -> Column:
        def join(entry: Column) -> Column:
            token, pair = F.substring(entry, 1, 1), F.substring(entry, 2, 2)
            others = F.array_remove(held["pairs"], entry)

            def renewed(text: Column) -> Column:
                beside = F.concat(F.lit(r"(?s)(?=(.\Q"), token, F.lit(r"\E|\Q"), token, F.lit(r"\E.))"))
                return state(text, F.array_union(others, tokens_among(F.regexp_extract_all(text, beside, F.lit(1)))))

            return F.when(F.instr(held["text"], pair) == 0, state(held["text"], others)).otherwise(
                let(F.replace(held["text"], pair, token), renewed)
            )

        return F.when(F.size(held["pairs"]) == 0, held).otherwise(let(F.array_min(held["pairs"]), join))

    # A join takes one character away and lists two pairs at most, so three times the bytes are steps enough.
    start = let(single, lambda text: state(text, tokens_among(F.regexp_extract_all(text, F.lit("(?s)(?=(..))"), F.lit(1)))))
    return F.aggregate(F.sequence(F.lit(1), 3 * F.octet_length(data)), start, join_next, lambda held: held["text"])


def fold_any_word(word: Column, table: Column) -> Column:
    return F.when(F.octet_length(word) < LONG_WORD, fold_word(word, table)).otherwise(fold_long_word(word, table))


def common_words_table(docs: DataFrame, table: DataFrame, text: str, most: int) -> DataFrame:
    """One row with the token characters of the ``most`` frequent words of all the texts.

    It is built and stored by tasks, laid out as ``hashed_maps``, so that the driver only passes it on.
    """
    frequent = (
        docs.select(F.explode(words_of(F.col(text))).alias("word"))
        .groupBy("word")
        .count()
        .orderBy(F.desc("count"), "word")
        .limit(most)
        .select("word")
        .repartition("word")
        .withColumn("table", table.select(F.struct("*")).scalar())
        .select("word", let(F.col("table"), lambda t: fold_any_word(F.col("word"), t)).alias("tokens"))
    )
    maps = max(1, most // 2)
    number = (F.xxhash64("word").bitwiseAND(LOW_BITS) % maps).alias("map")
    filled = frequent.groupBy(number).agg(F.collect_list(F.struct("word", "tokens")).alias("entries"))
    every = docs.sparkSession.range(maps).withColumnRenamed("id", "map").join(filled, "map", "left")
    ordered = every.agg(F.sort_array(F.collect_list(F.struct("map", "entries"))).alias("maps"))
    none = F.array().cast("array<struct<word:string,tokens:string>>")
    as_map = lambda m: F.map_from_entries(F.coalesce(m["entries"], none))
    return store(ordered.select(F.transform("maps", as_map).alias("common")), "common-words")


def encode(
    docs: DataFrame, ranks: dict[bytes, int], text: str = "text", ids: str = "ids", common_words: int = COMMON_WORDS
) -> DataFrame:
    """The rows with a column of token ids of their whole texts, special tokens read as plain text."""
    vocabulary = vocabulary_table(docs.sparkSession, ranks)
    common = common_words_table(docs, vocabulary, text, common_words)
    tables = F.struct(
        *[vocabulary.select(name).scalar().alias(name) for name in ("words", "bytes", "pairs")],
        common.scalar().alias("common"),
    )

    def tokens(table: Column) -> Column:
        token_text = lambda word: F.coalesce(
            find(table["common"], word), find(table["words"], word), fold_any_word(word, table)
        )
        return F.array_join(F.transform(words_of(F.col(f"row.{text}")), token_text), "")

    rows = docs.select(F.struct("*").alias("row")).withColumn("table", tables)
    encoded = rows.select("row", let(F.col("table"), tokens).alias("tokens"))
    characters = F.filter(F.split("tokens", ""), lambda c: c != "")
    return encoded.select("row.*", F.transform(characters, character_rank).alias(ids))


def decode(rows: DataFrame, ranks: dict[bytes, int], ids: str = "ids", data: str = "decoded") -> DataFrame:
    """The rows with a binary column that joins the bytes of their token ids."""
    table = vocabulary_table(rows.sparkSession, ranks).select("hex").scalar()
    pieces = lambda digits: F.unhex(F.array_join(F.transform(F.col(f"row.{ids}"), lambda i: digits[i]), ""))
    packed = rows.select(F.struct("*").alias("row")).withColumn("digits", table)
    joined = packed.select("row", let(F.col("digits"), pieces).alias("joined"))
    return joined.select("row.*", F.col("joined").alias(data))


def token_digests(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Per document: how many tokens it has, and SHA-256 digests of its ids and of what they decode to."""
    coded = decode(encode(docs.select("doc_id", "text"), ranks), ranks)
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def rank_file(tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenise every document and decode it again, to size a training run and prove the round trip."""
    return token_digests(input_table(spark, data_dir, "documents"), read_ranks(rank_file()))
