-- uses: stg_opportunities
-- Suspect deals with the rules that they break.
SELECT opportunity_id, deal_stage, engage_date, close_date, close_value, concat_ws(',',
    CASE WHEN count(*) OVER (PARTITION BY opportunity_id) > 1 THEN 'repeated_id' END,
    CASE WHEN deal_stage = 'unknown' THEN 'unknown_stage' END,
    CASE WHEN (is_won OR is_lost) AND close_date IS NULL THEN 'closed_without_date' END,
    CASE WHEN is_won AND (close_value IS NULL OR close_value <= 0) THEN 'won_without_value' END,
    CASE WHEN close_date < engage_date THEN 'closes_before_engaging' END
) AS reasons
FROM stg_opportunities
QUALIFY reasons <> ''
