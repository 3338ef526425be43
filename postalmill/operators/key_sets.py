"""Key sets for filtering DataFrames by membership, using null-safe equality."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postalmill.functions.codes import is_valid_code
from postalmill.operators.joins import matched, salted_join, unmatched
from postalmill.sources.batches import materialize_all

_WORDS_PER_BLOCK = 32


class KeySet:
    """A set of keys over any columns. Filtering shuffles the input unless the set is small."""

    def __init__(self, keys: DataFrame):
        self.keys = keys
        self.columns = keys.columns

    def matched(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is in the set."""
        return matched(df, self.keys, self.columns, nulls_equal=True)

    def unmatched(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the set."""
        return unmatched(df, self.keys, self.columns, nulls_equal=True)


class LabelledCodes(KeySet):
    """A postal code to label lookup that uses a broadcast bitmap to avoid a shuffle.

    `entries` has two columns: a unique code and its label, which must be one of `labels`.

    There are only 10^8 valid codes, so each gets dedicated bits in an exact bitmap. With up to
    three labels the bitmap is at most 25 MB regardless of table size, small enough to broadcast.
    Only rows with a null or malformed code fall back to a regular join.
    """

    def __init__(self, entries: DataFrame, labels: Sequence[str]):
        self._code, self._label = entries.columns
        super().__init__(entries.select(self._code))
        self._labels = F.lit(list(labels))
        self._width = len(labels).bit_length()
        block, word, shift = self._position()
        label_id = F.array_position(self._labels, F.col(self._label))
        bits = F.call_function("shiftleft", label_id, shift)
        encoded_df = entries.where(self._is_valid()).select(block, word, bits)
        words = (
            F.bit_or(F.when(F.col("word") == i, F.col("bits")).otherwise(0))
            for i in range(_WORDS_PER_BLOCK)
        )
        blocks = encoded_df.toDF("_block", "word", "bits").groupBy("_block")
        self._bitmap, self._malformed = materialize_all(
            blocks.agg(F.array(*words).alias("_words")),
            entries.where(~self._is_valid()),
        )

    def labelled(self, df: DataFrame) -> DataFrame:
        """Add the label for each row's code, or null if it has none."""
        block, word, shift = self._position()
        valid_df = df.where(self._is_valid())
        valid_df = valid_df.join(
            F.broadcast(self._bitmap), block == F.col("_block"), "left"
        )
        bits = F.call_function("shiftright", F.col("_words")[word], shift)
        label_id = bits.bitwiseAND(2**self._width - 1).cast("int")
        valid_df = valid_df.withColumn(self._label, F.get(self._labels, label_id - 1))
        invalid_df = df.where(~self._is_valid())
        invalid_df = salted_join(
            invalid_df, self._malformed, self.columns, nulls_equal=True
        )
        return valid_df.drop("_block", "_words").unionByName(invalid_df)

    def matched(self, df: DataFrame) -> DataFrame:
        """Return the rows whose code has a label."""
        return self.labelled(df).where(F.col(self._label).isNotNull()).drop(self._label)

    def unmatched(self, df: DataFrame) -> DataFrame:
        """Return the rows whose code has no label."""
        return self.labelled(df).where(F.col(self._label).isNull()).drop(self._label)

    def _is_valid(self) -> Column:
        return F.coalesce(is_valid_code(self._code), F.lit(False))

    def _position(self) -> tuple[Column, Column, Column]:
        """Return a valid code's block index, word index in the block and bit offset in the word."""
        code = F.col(self._code).try_cast("int")
        codes_per_word = 64 // self._width
        word = (code / codes_per_word).cast("int")
        block = (word / _WORDS_PER_BLOCK).cast("int")
        return block, word % _WORDS_PER_BLOCK, code % codes_per_word * self._width
