-- Each language's 2000 strongest phrases, from the counts of all phrases of one to four words.
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
           regexp_extract_all(unnest(regexp_split_to_array(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[.,;:!?\x0A-\x0D]')), '[^\x20\x09]+') AS words
    FROM documents
), frequent AS (
    SELECT lang, array_to_string(words[start:start + size - 1], ' ') AS phrase, size, count(*) AS a
    FROM (SELECT *, unnest(range(1, len(words) + 1)) AS start FROM pieces), range(1, 5) sizes(size)
    WHERE start + size - 1 <= len(words)
    GROUP BY ALL HAVING count(*) >= 30
), subsumed AS (
    SELECT part.lang, part.phrase
    FROM frequent longer, range(1, 5) starts(start), range(2, 4) sizes(size), frequent part
    WHERE part.lang = longer.lang AND part.size < longer.size AND 100 * longer.a >= 80 * part.a
      AND part.phrase = array_to_string(split(longer.phrase, ' ')[start:start + sizes.size - 1], ' ')
), cuts AS (
    SELECT lang, phrase, a, unnest(range(1, size)) AS k
    FROM frequent ANTI JOIN subsumed USING (lang, phrase)
), weakest AS (
    SELECT c.lang, c.phrase, c.a, head.a AS l, tail.a AS r,
           (2000000 * c.a::HUGEINT // (head.a + tail.a))::BIGINT AS score
    FROM cuts c
    JOIN frequent head
      ON head.lang = c.lang AND head.phrase = array_to_string(split(c.phrase, ' ')[:k], ' ')
    JOIN frequent tail
      ON tail.lang = c.lang AND tail.phrase = array_to_string(split(c.phrase, ' ')[k + 1:], ' ')
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM weakest JOIN (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang) USING (lang)
QUALIFY rank <= 2000
