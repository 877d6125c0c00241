SELECT message_id, message_kind, event_time, location_name, lmp_total::DOUBLE AS lmp_total, replay_control FROM decoded
