SELECT * FROM audit_ticket_history
