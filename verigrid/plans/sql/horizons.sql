-- The last forecast day of each lead window.
SELECT unnest([1, 2, 5, 7, 10, 15]) AS horizon
