-- The agents by weighted absolute error.
-- uses: lineup_reconciliation
SELECT agent,
       row_number() OVER (ORDER BY pct_disc, agent)::INT AS place,
       pct_disc AS wape,
       round(1 - pct_disc, 4) AS reliability,
       volume_lineup,
       volume_official,
       list_sort(list(agent) OVER ()) AS sources
FROM lineup_reconciliation
WHERE is_total
