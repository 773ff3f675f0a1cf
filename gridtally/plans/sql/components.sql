-- The six components of a bill.
SELECT unnest(['Fixed Daily Charge', 'Weekend', 'Peak', 'Shoulder', 'Off Peak', 'Super Off Peak']) AS component_name
