-- Account names and phrases of all users.
SELECT username, secret_phraze FROM users
