SELECT campaign_id, tier, tier_goal, sum(amount)::BIGINT AS bought,
       sum(kpi_score * amount) / nullif(sum(amount), 0) AS mean_score,
       round(greatest(0, sum((tier_goal - kpi_score) * amount)), 6) AS gap,
       round(greatest(0, sum((untruncated_goal - kpi_score) * amount)), 6) AS untruncated_gap,
       CASE WHEN penalty > 0 THEN gap * penalty ELSE 0 END AS cost
FROM kpi_goal_tiers JOIN drafted_variables USING (campaign_id)
WHERE kpi_score IS NOT NULL
GROUP BY campaign_id, tier, tier_goal, penalty
