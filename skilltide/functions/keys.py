"""API key hashing. Only digests are ever shuffled, stored in state or written."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace plus the separators U+001C to U+001F. Excludes zero-width spaces.
WHITESPACE_CHARS = (
    "\t\n\v\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def key_digest(key: Column | str) -> Column:
    """Return the SHA-256 digest of a key's UTF-8 bytes as lowercase hex."""
    return F.sha2(key, 256)


def presented_digest(key: Column | str) -> Column:
    """Hash a client-supplied key, first trimming any whitespace left by copy and paste."""
    return key_digest(F.btrim(key, F.lit(WHITESPACE_CHARS)))
