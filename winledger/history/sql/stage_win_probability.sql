-- uses: stage_moves
-- The chance of a win, summed over paths of ever more moves until nothing is left to add.
WITH RECURSIVE shares AS (
    SELECT *, moves / sum(moves) OVER (PARTITION BY manager, stage) AS share FROM stage_moves
), paths(manager, stage, chance) AS (
    SELECT manager, stage, share FROM shares WHERE next_stage = 'closed_won'
    UNION ALL
    SELECT s.manager, s.stage, sum(share * chance)
    FROM paths p JOIN shares s ON s.manager IS NOT DISTINCT FROM p.manager AND s.next_stage = p.stage
    WHERE chance > 1e-18
    GROUP BY ALL
)
SELECT manager, stage AS deal_stage, sum(moves)::BIGINT AS finished_stays,
    (SELECT coalesce(sum(chance), 0) FROM paths p
        WHERE p.manager IS NOT DISTINCT FROM m.manager AND p.stage = m.stage) AS win_probability
FROM stage_moves m
GROUP BY manager, stage
