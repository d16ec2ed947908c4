"""Dictionary encoding of common words to reduce the shuffle size of stripes.

Codes start with A-Z, so they cannot collide with lowercased words, and contain no stripe
delimiters. They can therefore be counted like words, and words without a code are left unchanged.
"""

from itertools import product
from string import ascii_letters, ascii_uppercase, digits, punctuation

import pyarrow as pa
import pyarrow.compute as pc

_CODE_SUFFIX_CHARACTERS = ascii_letters + digits + punctuation.replace(":", "")
_CODE_SUFFIX_LENGTHS = range(3)

# The number of available codes is fixed, regardless of corpus size.
MAX_CODES = len(ascii_uppercase) * sum(
    len(_CODE_SUFFIX_CHARACTERS) ** n for n in _CODE_SUFFIX_LENGTHS
)


class Abbreviations:
    """Codebook for up to :data:`MAX_CODES` of ``words``. Earlier words get the shortest codes."""

    def __init__(self, words: pa.StringArray):
        codes = (
            "".join(characters)
            for length in _CODE_SUFFIX_LENGTHS
            for characters in product(
                ascii_uppercase, *[_CODE_SUFFIX_CHARACTERS] * length
            )
        )
        self._words = words.unique()[:MAX_CODES]
        self._codes = pa.array(codes, pa.string(), size=len(self._words))

    def shortened(self, words: pa.StringArray) -> pa.StringArray:
        """Encode each word, leaving words without a code unchanged."""
        return _replace_values(words, self._words, self._codes)

    def spelled_out(self, phrases: pa.StringArray) -> pa.StringArray:
        """Decode phrases by replacing each code with its original word."""
        tokens = pc.split_pattern(phrases, " ")
        words = _replace_values(tokens.values, self._codes, self._words)
        return pc.binary_join(pa.ListArray.from_arrays(tokens.offsets, words), " ")


NO_ABBREVIATIONS = Abbreviations(pa.array([], pa.string()))


def _replace_values(
    values: pa.StringArray, old: pa.StringArray, new: pa.StringArray
) -> pa.StringArray:
    # Filter the mapping first: Arrow builds a hash table per call, and a batch uses few entries.
    in_batch = pc.is_in(old, values)
    return pc.coalesce(
        new.filter(in_batch).take(pc.index_in(values, old.filter(in_batch))), values
    )
