WITH
words AS (
    SELECT doc_id, is_target, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')) AS word
    FROM (SELECT doc_id, text, false AS is_target FROM documents UNION ALL SELECT NULL, text, true FROM benchmark)),
-- CRC-32, one bit at a time, from the lowest bit of each byte.
bits AS (
    SELECT word, flatten([[(('0x' || byte)::BIGINT >> place) & 1 FOR place IN range(8)]
                          FOR byte IN regexp_extract_all(hex(encode(word)), '..')]) AS bits
    FROM (SELECT DISTINCT word FROM words)),
hashed AS (
    SELECT word, xor(4294967295, list_reduce(
        list_prepend(4294967295, bits), lambda crc, next: xor(crc >> 1, 3988292384 * (xor(crc, next) & 1)))
    ) % 10000 AS bucket
    FROM bits),
features AS (SELECT doc_id, is_target, bucket FROM words JOIN hashed USING (word)),
gains AS (
    SELECT bucket,
           floor(1000 * ln((t + 1) * (sum(s) OVER () + 10000) / ((s + 1) * (sum(t) OVER () + 10000)))) AS gain
    FROM (SELECT bucket, count_if(NOT is_target)::DOUBLE AS s, count_if(is_target)::DOUBLE AS t
          FROM features GROUP BY bucket)),
weights AS (
    SELECT doc_id, count(*) AS n, floor(sum(gain) / count(*))::BIGINT AS mean_gain
    FROM features JOIN gains USING (bucket) WHERE NOT is_target GROUP BY doc_id),
scored AS (
    SELECT doc_id, coalesce(n, 0) AS n_features, coalesce(mean_gain, 0) AS weight,
           (('0x' || sha256('2024:' || doc_id)[:8])::BIGINT + 0.5::DOUBLE) / 4294967296 AS draw,
           weight + floor(-1000 * ln(-ln(draw)))::BIGINT AS score, n_features >= 20 AS competes
    FROM documents LEFT JOIN weights USING (doc_id)),
placed AS (
    SELECT *, row_number() OVER (PARTITION BY competes ORDER BY score DESC, doc_id) AS place,
           competes AND place <= count(*) OVER (PARTITION BY competes) // 10 AS kept
    FROM scored)
SELECT doc_id, n_features, weight, score, if(kept, place, NULL) AS rank, n_features AS n_words, kept FROM placed
