-- The agents whose line-ups are read.
SELECT unnest(['ATOL', 'BRISA', 'CORAL', 'DUNA']) AS agent
