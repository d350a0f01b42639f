FROM $string_monitoring
