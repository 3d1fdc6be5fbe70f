WITH RECURSIVE written AS (
    SELECT lower(trim(institution, ' ')) AS spelling, count(*) AS learner_rows
    FROM learners
    WHERE institution <> 'NULL' AND trim(institution, ' ') <> ''
    GROUP BY ALL
), gaps AS (
    -- Two names are one edit apart if they agree on both sides of a gap of at most one code point.
    SELECT spelling, left(spelling, place) AS head, substr(spelling, place + width + 1) AS tail
    FROM (SELECT spelling, unnest(range(length(spelling) + 1)) AS place FROM written),
         (VALUES (0), (1)) AS widths (width)
    WHERE length(spelling) >= 8
), links AS (
    SELECT DISTINCT a.spelling AS source, b.spelling AS target
    FROM gaps AS a JOIN gaps AS b USING (head, tail)
), reachable (spelling, other) AS (
    SELECT spelling, spelling FROM written
    UNION
    SELECT spelling, target FROM reachable JOIN links ON source = other
)
SELECT own.spelling AS institution_name, own.learner_rows,
       first(other ORDER BY linked.learner_rows DESC, other) AS standard_name,
       count(*) AS group_names
FROM reachable
JOIN written AS own USING (spelling)
JOIN written AS linked ON linked.spelling = other
GROUP BY own.spelling, own.learner_rows
