SELECT DISTINCT *
FROM (SELECT unnest(['current', strftime(published_at, '%Y_%m_%d_%H')]) AS folder, * FROM plan_archive)
QUALIFY published_at = max(published_at) OVER (PARTITION BY folder)
