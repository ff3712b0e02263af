SELECT DISTINCT m.username, g.layer, g.privilege
FROM group_members m JOIN (
  SELECT 'admins' AS group_name, l.layer, p.privilege
  FROM (VALUES ('bronze'), ('silver'), ('gold')) l(layer), (VALUES ('SELECT'), ('MODIFY'), ('CREATE TABLE')) p(privilege)
  UNION ALL
  SELECT 'data_engineers', l.layer, p.privilege
  FROM (VALUES ('bronze'), ('silver'), ('gold')) l(layer), (VALUES ('SELECT'), ('MODIFY'), ('CREATE TABLE')) p(privilege)
  UNION ALL SELECT 'analysts', 'silver', 'SELECT'
  UNION ALL SELECT 'analysts', 'gold', 'SELECT'
) g ON m.group_name = g.group_name
