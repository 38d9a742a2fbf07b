SELECT record_id AS donation_id, opportunity_id AS fundraiser_id, nullif(trim(donor_name), '') AS donor_name, nullif(trim(donor_email), '') AS donor_email,
       campaign_name, upper(trim(split_part(payment_status, '.', -1))) AS payment_status, upper(trim(split_part(donation_type, '.', -1))) AS donation_type,
       CAST(donation_amount AS DECIMAL(18, 2)) AS amount, payment_date
FROM {{crm:donations:opportunity_id, donor_name, donor_email, campaign_name, payment_status, donation_type, donation_amount, payment_date}}
