-- The connection register without copies.
SELECT DISTINCT * FROM icp_master
