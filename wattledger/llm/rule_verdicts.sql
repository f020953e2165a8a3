WITH
stop_words AS (
    SELECT flatten([[word, upper(word[1]) || word[2:], upper(word)] FOR word IN regexp_extract_all('
        the of and to a in is that it for was on with as be by are this at from have
        de la le et les en des un du une que pour est par avec qui dans sur pas au
        der die und den von zu das sich mit auf für ist im nicht dem ein eine als
        el y los las se del por con no una su para es al lo', '\S+')]) AS spellings),
split AS (
    SELECT doc_id, text, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(text, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM (SELECT doc_id, coalesce(text, '') AS text FROM documents)),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER onward || ' ' || lead(word, 2) OVER onward AS run
    FROM words WINDOW onward AS (PARTITION BY doc_id ORDER BY place)),
covered AS (
    SELECT DISTINCT doc_id, unnest([place, place + 1, place + 2])
    FROM (SELECT * FROM windows QUALIFY count(run) OVER (PARTITION BY doc_id, run) > 1)),
counts AS (
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           (SELECT count(*) FROM covered WHERE covered.doc_id = split.doc_id) AS n_repeat_words,
           (SELECT count(*) FROM words
            WHERE words.doc_id = split.doc_id AND word IN (SELECT unnest(spellings) FROM stop_words)) AS n_stop_words,
           len(lines) AS n_lines,
           len([line FOR line IN lines IF regexp_matches(line, '^[ \t]*[-*•‣◦·] ')]) AS n_bullet_lines,
           len([line FOR line IN lines IF regexp_matches(line, '(\.\.\.|…)[ \t\r]*$')]) AS n_cut_lines
    FROM split),
judged AS (
    SELECT *, concat_ws(',',
        if(n_bullet_lines > 0.9 * n_lines, 'bullet_lines', NULL),
        if(n_cut_lines > 0.3 * n_lines, 'cut_lines', NULL),
        if(n_words < 50, 'length', NULL),
        if(n_dup_lines > 0.3 * n_lines, 'repeated_lines', NULL),
        if(n_repeat_words > 0.5 * n_words, 'repeated_words', NULL),
        if(n_stop_words < 0.05 * n_words, 'stop_words', NULL),
        if(n_symbols > 0.1 * n_words, 'symbols', NULL),
        if(word_chars NOT BETWEEN 3 * n_words AND 10 * n_words, 'word_length', NULL)) AS broken_rules
    FROM counts)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed, broken_rules = '' AS kept, broken_rules
FROM judged
