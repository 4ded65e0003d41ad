"""Jobs that run to completion and write messages, tables, reports or exports."""
