"""Record linkage for the register: shared homes, duplicate registrations and spelling variants."""
