SELECT message_id, topic, reason FROM {{decoded_messages}} WHERE reason IS NOT NULL
