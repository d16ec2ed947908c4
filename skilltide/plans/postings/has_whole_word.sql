-- Whether `term` stands in `lowered` as a whole word: the text is cut at each occurrence, and the
-- characters on both sides of some cut must be no part of a word.
CASE WHEN contains(lowered, term) THEN list_bool_or([
    regexp_matches(term || string_split(' ' || lowered, term)[cut], '[^\p{L}\p{N}_]$')
        AND regexp_matches(string_split(lowered || ' ', term)[cut + 1] || term, '^[^\p{L}\p{N}_]')
    FOR cut IN range(1, len(string_split(lowered, term)))
]) END
