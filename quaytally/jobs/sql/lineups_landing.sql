-- All line-up rows, typed.
-- uses: lineup_rows
SELECT agent, position_date, etb, eta, port, product, tonnes::DOUBLE AS tonnes, vessel_id, vessel,
       call_id, importer_id, stage, origin, berth, remarks, received_at
FROM lineup_rows
