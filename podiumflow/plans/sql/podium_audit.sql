WITH entries AS (
    SELECT contest_id, place,
        coalesce(list_position(['gold', 'silver', 'bronze'], trim(lower(medal), ' ')), 4) AS prize
    FROM athlete_event_results
    WHERE contest_id IS NOT NULL
),
findings AS (
    SELECT contest_id, prize, name,
        NOT EXISTS (
            FROM entries e WHERE e.contest_id = c.contest_id AND e.prize = m.prize
        ) AS is_missing,
        EXISTS (
            FROM entries e
            JOIN entries lesser USING (contest_id)
            WHERE e.contest_id = c.contest_id AND e.prize = m.prize
                AND lesser.prize > e.prize AND lesser.place < e.place
        ) AS is_outplaced
    FROM (SELECT DISTINCT contest_id FROM entries) c,
        (VALUES (1, 'gold'), (2, 'silver'), (3, 'bronze')) m (prize, name)
)
SELECT contest_id,
    coalesce(string_agg(name, ',' ORDER BY prize) FILTER (is_missing), '') AS missing_medals,
    coalesce(string_agg(name, ',' ORDER BY prize) FILTER (is_outplaced), '') AS outplaced_medals
FROM findings
WHERE is_missing OR is_outplaced
GROUP BY contest_id
