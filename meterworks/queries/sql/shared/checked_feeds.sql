SELECT DISTINCT process, provider_name AS feed FROM provider_roster WHERE status = 'checked'
