"""Event types, devices and acquisition sources logged by the marketplace."""

# Event types: the job seeker journey in order, followed by two negative experience signals.
SESSION_START = "session_start"
SIGNUP = "signup"
PROFILE_COMPLETE = "profile_complete"
RESUME_UPLOAD = "resume_upload"
JOB_SEARCH = "job_search"
JOB_VIEW = "job_view"
JOB_APPLY = "job_apply"
INTERVIEW_INVITE = "interview_invite"
IRRELEVANT_JOB_SHOWN = "irrelevant_job_shown"
GHOSTED_BY_RECRUITER = "ghosted_by_recruiter"

KNOWN_EVENT_TYPES = (
    SESSION_START,
    SIGNUP,
    PROFILE_COMPLETE,
    RESUME_UPLOAD,
    JOB_SEARCH,
    JOB_VIEW,
    JOB_APPLY,
    INTERVIEW_INVITE,
    IRRELEVANT_JOB_SHOWN,
    GHOSTED_BY_RECRUITER,
)

# Logged but not part of the journey; used only for recommendations.
JOB_SAVE = "job_save"

# The steps of the standard acquisition funnel.
FUNNEL_STEPS = (
    SESSION_START,
    SIGNUP,
    PROFILE_COMPLETE,
    JOB_SEARCH,
    JOB_APPLY,
    INTERVIEW_INVITE,
)

# Recruiter actions, logged under the job seeker's user ID.
RECRUITER_EVENTS = (INTERVIEW_INVITE, GHOSTED_BY_RECRUITER)

# User segmentation dimensions and their known values. Unknown values are also retained.
DIMENSIONS = ("device", "source")
KNOWN_DEVICES = ("mobile", "desktop", "tablet")
KNOWN_SOURCES = ("organic", "paid_ad", "referral", "email")
