"""Status values as written by the source. Matching is exact, so other spellings count as different statuses."""

# Application statuses.
APPROVED = "Одобрена"
REJECTED = "Отклонена"
CANCELED = "Аннулирована"
UNDER_REVIEW = "Анализ"

# Loan statuses.
ACTIVE = "Активен"
OVERDUE = "Просрочен"
CLOSED = "Закрыт"

# Map each mart column to the status it counts.
APPLICATION_OUTCOMES = {
    "approved": APPROVED,
    "rejected": REJECTED,
    "canceled": CANCELED,
    "analysis": UNDER_REVIEW,
}
LOAN_STATES = {"active_loans": ACTIVE, "overdue_loans": OVERDUE, "closed_loans": CLOSED}

# Delivery statuses in the source's ledger.
DELIVERY_DONE = "DONE"
DELIVERY_FAILED = "FAILED"
