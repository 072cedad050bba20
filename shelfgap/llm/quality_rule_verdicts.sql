WITH docs AS (
    SELECT doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')]
            AS lines
    FROM documents
), phrases AS (
    SELECT doc_id, unnest(range(1, len(words) - 1)) AS first_word,
        unnest([concat_ws(' ', words[i], words[i + 1], words[i + 2])
            FOR i IN range(1, len(words) - 1)]) AS phrase
    FROM docs
), repeated AS (
    SELECT doc_id, first_word FROM phrases QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
), repeats AS (
    SELECT doc_id, count(DISTINCT first_word + step) AS n
    FROM repeated, range(3) AS steps(step) GROUP BY doc_id
), measures AS (
    SELECT doc_id,
        len(words) AS n_words,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(n, 0) AS n_repeat_words,
        len(lines) AS n_lines,
        len(regexp_extract_all(body, '\p{Lu}{2,}')) AS n_capital_runs,
        len([word FOR word IN words IF NOT regexp_matches(word, '\pL')]) AS n_letterless_words,
        regexp_matches(body, '(?i)lorem ipsum') AS has_placeholder,
        len([line FOR line IN lines IF regexp_matches(line, '^[ \t]*[-*•‣◦] ')]) AS n_bullets,
        len([line FOR line IN lines IF regexp_matches(line, '(\.{3}|…)[ \t\r]*$')]) AS n_ellipses
    FROM docs LEFT JOIN repeats USING (doc_id)
), failures AS (
    SELECT *, [
        n_words < 50,
        100 * n_repeat_words > 50 * n_words,
        100 * n_symbols > 10 * n_words,
        100 * n_capital_runs > 50 * n_words,
        100 * n_letterless_words > 20 * n_words,
        has_placeholder,
        word_chars NOT BETWEEN 3 * n_words AND 10 * n_words,
        100 * n_dup_lines > 30 * n_lines,
        100 * n_bullets > 90 * n_lines,
        100 * n_ellipses > 30 * n_lines,
        n_words > 100000
    ]::INTEGER[] AS failed
    FROM measures
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    list_sum(failed[1:2]) > 0 AS base_failed,
    list_sum(failed[1:6]) = 0 AND list_sum(failed[7:11]) <= 1 AS kept,
    list_sum([failed[place + 1] << place FOR place IN range(11)])::BIGINT AS failed_bits,
    2 AS policy_version
FROM failures
