SELECT user_id, username, dn
FROM user_profiles
WHERE [lower(trim(part, ' ')) FOR part IN string_split(replace(dn, '\,', chr(1)), ',')][-4:]
      = ['ou=sales', 'ou=people', 'dc=example', 'dc=test']
