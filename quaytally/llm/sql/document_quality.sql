WITH split AS (
    SELECT doc_id, source, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents),
windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER own || ' ' || lead(word, 2) OVER own AS three
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)
    WINDOW own AS (PARTITION BY doc_id ORDER BY place)),
recurring AS (
    SELECT doc_id, place FROM windows
    WHERE three IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1),
repeats AS (
    SELECT doc_id, count(DISTINCT covered) AS repeated
    FROM (SELECT doc_id, unnest([place, place + 1, place + 2]) AS covered FROM recurring)
    GROUP BY doc_id),
measured AS (
    SELECT doc_id, source,
        len(words) AS n_words,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(regexp_extract_all(body, '\p{Lu}')) AS n_capitals,
        len(lines) AS n_lines,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(repeated, 0) AS n_repeat_words
    FROM split LEFT JOIN repeats USING (doc_id)),
judged AS (
    SELECT *, concat_ws(',',
        CASE WHEN n_words < 50 THEN 'too_short' END,
        CASE WHEN 2 * n_repeat_words > n_words THEN 'repetitive' END,
        CASE WHEN 4 * n_symbols > n_words THEN 'symbols' END,
        CASE WHEN word_chars NOT BETWEEN 3 * n_words AND 12 * n_words THEN 'word_length' END,
        CASE WHEN 5 * n_dup_lines > 4 * n_lines THEN 'duplicate_lines' END,
        CASE WHEN 5 * n_capitals > 2 * word_chars THEN 'capitals' END) AS failed_rules
    FROM measured),
hosts AS (
    SELECT source, count(*)::DOUBLE AS docs, count_if(failed_rules <> '')::DOUBLE AS failed,
        sum(failed) OVER () / sum(docs) OVER () AS mean
    FROM judged WHERE source IS NOT NULL GROUP BY source),
-- How much more the hosts' rates scatter than sampling explains.
scatter AS (
    SELECT *, CASE WHEN mean NOT IN (0, 1) AND count(*) OVER () NOT IN (1, sum(docs) OVER ()) THEN
        (sum(docs * (failed / docs - mean) ^ 2) OVER () / (mean * (1 - mean)) - count(*) OVER () + 1)
        / (sum(docs) OVER () - sum(docs ^ 2) OVER () / sum(docs) OVER () - count(*) OVER () + 1)
        END AS correlation
    FROM hosts),
verdicts AS (
    SELECT source,
        if(correlation > 0, least(greatest(1 / correlation - 1, 2), 1000), 1000) AS strength,
        (failed + mean * strength) / (docs + strength) AS host_rate,
        sqrt(host_rate * (1 - host_rate) / (docs + strength + 1)) AS deviation,
        host_rate > 0.5 AND host_rate - 2 * deviation > mean AS rejected
    FROM scatter)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed,
    failed_rules = '' AND rejected IS NOT TRUE AS kept,
    failed_rules, host_rate, rejected IS TRUE AS host_rejected
FROM judged LEFT JOIN verdicts USING (source)
