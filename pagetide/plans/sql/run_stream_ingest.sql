WITH creations AS {{topic_events}}
FROM {{serving_rows}}
