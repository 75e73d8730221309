-- The twenty largest discrepancies of any agent.
-- uses: lineup_reconciliation
SELECT row_number() OVER (ORDER BY abs(discrepancy) DESC, agent, product)::INT AS place,
       * EXCLUDE (is_total)
FROM lineup_reconciliation
WHERE NOT is_total AND discrepancy <> 0
QUALIFY place <= 20
