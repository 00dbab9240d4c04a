WITH picks AS (
    SELECT contest_id, athlete_id, count(*) AS n_bets, sum(stake) AS staked,
        sum(stake * odds) AS liability, last(odds ORDER BY placed_at, bet_id) AS last_odds,
        row_number() OVER (PARTITION BY contest_id ORDER BY sum(stake * odds) DESC) AS dearest
    FROM (SELECT DISTINCT * FROM bets)
    WHERE contest_id IS NOT NULL AND athlete_id IS NOT NULL
        AND isfinite(stake) AND stake > 0 AND isfinite(odds) AND odds >= 1
    GROUP BY contest_id, athlete_id
)
SELECT * EXCLUDE (dearest),
    sum(staked) OVER contest AS contest_staked,
    sum(liability) FILTER (WHERE dearest <= 3) OVER contest AS podium_payout,
    greatest(1, sum(staked) OVER contest / (3 * 1.05 * staked)) AS money_odds
FROM picks
WINDOW contest AS (PARTITION BY contest_id)
