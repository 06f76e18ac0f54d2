WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
),
windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 1)) AS start,
           unnest([words[n:n + 2] FOR n IN range(1, len(words) - 1)]) AS phrase
    FROM split
),
repeats AS (
    SELECT doc_id, count(DISTINCT start + step) AS covered
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1), range(3) steps (step)
    GROUP BY doc_id
),
ledger AS (
    SELECT doc_id, len(words) AS n_words,
           len(regexp_extract_all(body, '[^\x20\x09-\x0D]')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(covered, 0) AS n_repeat_words, len(lines) AS n_lines,
           len(regexp_extract_all(body, '\pL')) AS n_letters,
           len(regexp_extract_all(body, '\p{Lu}')) AS n_capitals,
           ['too_few_words', 'repeated_words', 'many_symbols', 'repeated_lines', 'odd_word_length',
            'few_letters', 'shouting'] AS rules,
           [n_words < 50, 2 * n_repeat_words > n_words, 4 * n_symbols > n_words, 2 * n_dup_lines > n_lines,
            word_chars NOT BETWEEN 2 * n_words AND 15 * n_words, 2 * n_letters < word_chars,
            2 * n_capitals > n_letters] AS fails
    FROM split
    LEFT JOIN repeats USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       fails[1] OR fails[2] AS base_failed, NOT list_bool_or(fails) AS kept, n_lines, n_letters, n_capitals,
       list_sum([fails[n]::INT << (n - 1) FOR n IN range(1, 8)])::BIGINT AS failure_bits,
       'v2' AS policy, [rules[n] FOR n IN range(1, 8) IF fails[n]] AS failed_rules
FROM ledger
