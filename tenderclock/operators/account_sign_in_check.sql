-- Three stand-in attempts per account, matched exactly against all accounts.
WITH a AS (
  SELECT id AS user_id, 'exact' AS kind, username AS u, secret_phraze AS p FROM users
  UNION ALL SELECT id, 'upper', upper(username), secret_phraze FROM users
  UNION ALL SELECT id, 'padded', username, secret_phraze || ' ' FROM users)
SELECT a.user_id, a.kind,
       EXISTS (SELECT 1 FROM users x WHERE x.username = a.u AND x.secret_phraze = a.p) AS matched
FROM a
