SELECT seen.stage_name, count(DISTINCT opportunity_id) AS closed_deals,
       count(DISTINCT opportunity_id) FILTER (is_won) AS won_deals,
       won_deals / closed_deals AS win_rate
FROM opportunity_snapshots AS seen JOIN current_opportunities USING (opportunity_id)
WHERE is_closed AND seen.stage_name IS NOT NULL
GROUP BY seen.stage_name
