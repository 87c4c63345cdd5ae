-- The 2000 best collocations of each language, counted phrase by phrase.
WITH parts AS (
  SELECT coalesce(lang, 'und') AS lang, unnest(string_split_regex(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[.,;:!?\x0A-\x0D]')) AS part
  FROM documents),
words AS (SELECT lang, regexp_extract_all(part, '[^\x20\x09]+') AS w FROM parts),
places AS (SELECT lang, w, unnest(range(1, len(w) + 1)) AS i FROM words),
phrases AS (
  SELECT lang, size, array_to_string(w[i:i + size - 1], ' ') AS phrase, count(*) AS f
  FROM places, (SELECT unnest([1, 2, 3, 4]) AS size) WHERE i + size - 1 <= len(w) GROUP BY ALL),
found AS (SELECT lang, size, phrase, f AS a, string_split(phrase, ' ') AS w FROM phrases WHERE size > 1 AND f >= 30),
cuts AS (SELECT *, unnest(range(1, size)) AS cut FROM found),
scored AS (
  SELECT c.lang, c.phrase, c.a, cut, x.f AS l, y.f AS r, CAST(2000000 * CAST(c.a AS HUGEINT) // (x.f + y.f) AS BIGINT) AS score
  FROM cuts c JOIN phrases x ON x.lang = c.lang AND x.phrase = array_to_string(c.w[1:cut], ' ')
  JOIN phrases y ON y.lang = c.lang AND y.phrase = array_to_string(c.w[cut + 1:], ' ')),
weakest AS (
  SELECT lang, phrase, a, l, r, score FROM scored
  QUALIFY row_number() OVER (PARTITION BY lang, phrase ORDER BY score, cut) = 1),
inner_phrases AS (
  SELECT lang, a, unnest(flatten(list_transform(range(2, size), lambda n: list_transform(
    range(1, size - n + 2), lambda s: array_to_string(w[s:s + n - 1], ' '))))) AS phrase
  FROM found WHERE size > 2),
around AS (SELECT lang, phrase, max(a) AS most FROM inner_phrases GROUP BY ALL),
totals AS (SELECT lang, sum(len(w)) AS n FROM words GROUP BY lang)
SELECT s.lang, row_number() OVER (PARTITION BY s.lang ORDER BY score DESC, s.a DESC, s.phrase) AS rank,
       s.phrase, s.a, l, r, CAST(n AS BIGINT) AS n, score
FROM weakest s JOIN totals t ON s.lang = t.lang LEFT JOIN around o ON o.lang = s.lang AND o.phrase = s.phrase
WHERE most IS NULL OR 100 * most < 80 * s.a
QUALIFY rank <= 2000
