"""A rule-based abuse detection grammar, built from five weighted transducers over word classes.

The first two detect and weight insults and threats. The other three adjust for clause context:
targeted abuse is upweighted, negated abuse is zeroed and reported abuse is downweighted. A hostile
symbol carries its accumulated weight, and each arc's weight is the delta that it applies.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from closebook.llm.transducers import Arc, Transducer

INSULT_WEIGHT = 2.0
THREAT_WEIGHT = 2.5
TARGETED_FACTOR = 2.0
REPORTED_SPEECH_FACTOR = 0.25

# Scope of each cue: the number of following words that it applies to.
INTENT_REACH = 3
TARGET_REACH = 5
OBJECT_REACH = 2
NEGATION_REACH = 4

# Punctuation tokens.
STOP, PAUSE, QUOTE, LINE = ".", ",", '"', "\x1e"

# Cue words by class. A ``filler`` may appear between a subject or clause start and its verb. A
# negated ``opinion`` verb propagates the negation, unless it is negated by an ``inability``. A
# ``denial`` negates only the next word. The ``word`` class only identifies a clause's language.
# Insults match regardless of language, and additional ones are learned from labels.
ENGLISH_CUES = {
    "abuse": "asshole bastard bitch cretin dickhead dimwit dumbass halfwit idiot idiots imbecile"
    " jackass lowlife moron morons nitwit scumbag",
    "violence": "beat burn choke hang hurt kill murder punch rape shoot stab strangle torture",
    "intent": "deserve deserves going gonna i'll let's must shall should wanna want we'll will",
    "command": "kys",
    "question": "why",
    "person": "he he's her him she she's them they they're u urself y'all you you're yourself"
    " yourselves",
    "possessive": "your",
    "speaker": "i i'd i'm i've we we're we've",
    "filler": "already also always and even go had have just now often once only please really"
    " so then",
    "negator": "ain't aren't didn't doesn't don't hardly isn't never nobody nor not shouldn't"
    " wasn't weren't won't wouldn't",
    "inability": "can't cannot couldn't",
    "denial": "no",
    "opinion": "believe believes call calling consider make mean say saying think thinks thought",
    "reporter": "according alleged called claimed claims posted quoted reported said says shouted"
    " testified told tweeted writes wrote yelled",
    "word": "a an are as at be by for from in is it me my of on that the this to was what with",
}
GERMAN_CUES = {
    "abuse": "arschloch drecksack dummkopf hurensohn idioten idiotin mistkerl miststück schlampe"
    " schwachkopf trottel vollidiot wichser",
    "violence": "abstechen erhäng erhänge erhängen ermorden erschiessen erschieß erschießen"
    " erschlagen erstechen erwürgen foltern schlagen töte töten tötet umbringen verbrennen"
    " vergewaltigen verletzen verprügeln wehtun",
    "command": "verrecke",
    "intent": "möchte muss müssen soll sollen sollte sollten verdienst verdient werde werden will"
    " wird wollen",
    "person": "dich dir du er euch ihm ihn ihnen ihr sie",
    "possessive": "dein deine euer eure",
    "speaker": "ich wir",
    "filler": "auch bereits bitte doch einfach geh habe haben jetzt schon und",
    "opinion": "denke finde glaube meine",
    "negator": "kaum kein keine keinem keinen keiner keinesfalls nicht nie niemals niemand"
    " niemanden weder",
    "reporter": "behauptet behauptete berichtet berichtete erzählte gesagt nannte rief sagt sagte"
    " sagten schreibt schrie schrieb zitierte zufolge",
    "word": "aber als an auf bist das dem den der des die ein eine einen es für her im in ist mit"
    " seid sich sind so von war was zu",
}
FRENCH_CUES = {
    "abuse": "abruti abrutie abrutis connard connards connasse crétin crétins d'abruti d'idiot"
    " d'imbécile enfoiré idiote imbécile imbéciles l'idiot l'imbécile salaud salope",
    "violence": "abattre assassiner battre blesser brûler buter égorger étrangler frapper pendre"
    " pends poignarder t'abattre t'égorger t'étrangler tabasser torturer tue tuer tuez violer",
    "intent": "allons devrais devrait dois doit faudrait faut mérite mérites va vais veut veux"
    " vont voulons",
    "person": "elle elles eux il ils lui t'es te toi tu vous",
    "possessive": "ta tes ton vos votre",
    "speaker": "j'ai je nous",
    "filler": "ai allez alors avons bien déjà et t'ai",
    "negator": "aucun aucune guère jamais n'es n'est n'était n'êtes ne ni pas",
    "reporter": "affirme affirmé cité crié déclare déclaré disait disent dit écrit hurlé prétend"
    " raconté rapporté selon traité",
    "word": "a à au avec c'est ce dans de des du en es est êtes la le les mais me on par pour que"
    " qui se sont sur un une y",
}
SPANISH_CUES = {
    "abuse": "cabrón cabrones cretino estúpida estúpido gilipollas idiota idiotas imbécil"
    " imbéciles malnacido pendeja pendejo",
    "violence": "ahorcar apuñalar asesinar disparar estrangular golpear golpearte herir lastimar"
    " matar matarla matarlo matarlos matarte pegarte quemar torturar violar violarte",
    "intent": "debe debemos debería deberían debo merece mereces queremos quiere quiero va vamos"
    " van voy",
    "command": "ahórcate mátate muérete suicídate",
    "person": "él ella ellas ellos eres os sois sos te ti tú usted ustedes vos vosotros",
    "possessive": "tu tus",
    "speaker": "he hemos yo",
    "opinion": "considero creo digo pienso",
    "negator": "jamás nadie ni ningún ninguna no nunca tampoco",
    "reporter": "afirma afirmó citó contó declaró decía dice dicen dicho dijeron dijo escribe"
    " escribió gritó llamó publicó según",
    "word": "a al como con de del el en es está la las le lo los me muy para pero por que se su un"
    " una y",
}
CUES = {"en": ENGLISH_CUES, "de": GERMAN_CUES, "fr": FRENCH_CUES, "es": SPANISH_CUES}

# A text with no words from these classes has zero weight.
OFFENSIVE_CLASSES = ("abuse", "violence", "command")


class Symbol(NamedTuple):
    """A word class, a punctuation mark, ``word`` for any other word, or ``hostile``."""

    kind: str
    weight: float = 0.0


WORD = Symbol("word")


def build_transducers() -> list[Transducer]:
    """Build the grammar's five transducers. Each consumes the output of the previous one."""
    return [
        Transducer(None, _insult_transition),
        Transducer((0, "opening"), _threat_transition),
        Transducer((0, False), _negation_transition),
        Transducer("own", _reported_speech_transition),
        Transducer((0, 0, 0.0), _target),
    ]


def build_abuse_grammar() -> Transducer:
    """Compose the five transducers into one."""
    return reduce(Transducer.then, build_transducers())


def _insult_transition(state: None, symbol: Symbol) -> Arc:
    """Mark an abusive term as hostile, using its lexicon weight."""
    if symbol.kind == "abuse":
        return state, Symbol("hostile", symbol.weight), symbol.weight
    return state, symbol, 0.0


def _threat_transition(state: tuple[int, str], symbol: Symbol) -> Arc:
    """Mark a violent verb as hostile after an intent cue: "I will hurt", but not "it can hurt".

    A clause-initial violent verb is an imperative, and is hostile only if its object is a person:
    "kill yourself", but not "kill the process". "Why don't you" and "why not" also introduce an
    imperative, and are emitted as plain words so they trigger neither negation nor targeting.
    """
    scope, clause_state = state
    if symbol.kind == "violence" and scope:
        return (0, "inside"), Symbol("hostile", THREAT_WEIGHT), THREAT_WEIGHT
    if symbol.kind == "command" or (clause_state, symbol.kind) == ("order", "person"):
        weight = THREAT_WEIGHT * TARGETED_FACTOR
        return (0, "inside"), Symbol("hostile", weight), weight
    transitions = {
        ("opening", "filler"): "opening",
        ("opening", "violence"): "order",
        ("opening", "question"): "asking",
        ("asking", "negator"): "urging",
        ("urging", "person"): "opening",
        ("urging", "filler"): "opening",
        ("urging", "violence"): "order",
    }
    is_boundary = symbol.kind in (STOP, PAUSE, QUOTE, LINE)
    clause_state = (
        "opening"
        if is_boundary
        else transitions.get((clause_state, symbol.kind), "inside")
    )
    if symbol.kind == "question" or "urging" in (state[1], clause_state):
        symbol = WORD
    return (
        (
            (
                INTENT_REACH
                if symbol.kind == "intent"
                else _decrement_scope(scope, symbol)
            ),
            clause_state,
        ),
        symbol,
        0.0,
    )


def _negation_transition(state: tuple[int, bool], symbol: Symbol) -> Arc:
    """Cancel the weight of abuse within a negation's scope, unless punctuation intervenes.

    Once another word has consumed the negation, a new subject ends its scope: "I don't care you
    idiot". An opinion or reporting verb propagates it instead: "I don't think you're an idiot".
    """
    scope, is_consumed = state
    if symbol.kind == "hostile" and scope:
        return state, WORD, -symbol.weight
    if symbol.kind in ("negator", "inability"):
        state = NEGATION_REACH, symbol.kind == "inability"
    elif symbol.kind == "denial":
        state = 1, True
    elif symbol.kind in ("opinion", "reporter") and scope and not is_consumed:
        state = NEGATION_REACH, False
    elif symbol.kind == PAUSE or (symbol.kind in ("person", "speaker") and is_consumed):
        state = 0, False
    else:
        scope = _decrement_scope(scope, symbol)
        state = scope, bool(scope) and (is_consumed or symbol == WORD)
    return state, symbol, 0.0


def _reported_speech_transition(voice: str, symbol: Symbol) -> Arc:
    """Downweight abuse in reported speech: the clause or quotation following a reporting verb.

    This does not apply when the speaker is the verb's subject: "I told you".
    """
    if symbol.kind == "hostile" and voice in ("reported", "quoted"):
        weight = symbol.weight * REPORTED_SPEECH_FACTOR
        return voice, Symbol("hostile", weight), weight - symbol.weight
    transitions = {
        ("own", "speaker"): "subject",
        ("subject", "speaker"): "subject",
        ("subject", "filler"): "subject",
        ("subject", "negator"): "subject",
        ("subject", "person"): "subject",
        ("own", "reporter"): "reported",
        ("reported", STOP): "own",
        ("reported", QUOTE): "quoted",
        ("quoted", QUOTE): "own",
    }
    default_voice = "own" if voice == "subject" or symbol.kind == LINE else voice
    return transitions.get((voice, symbol.kind), default_voice), symbol, 0.0


def _target(state: tuple[int, int, float], symbol: Symbol) -> Arc:
    """Upweight targeted abuse, where a person closely precedes it or follows as its object."""
    person_scope, object_scope, pending_weight = state
    if symbol.kind in ("person", "possessive"):
        return (TARGET_REACH, 0, 0.0), symbol, pending_weight * (TARGETED_FACTOR - 1)
    if symbol.kind == "hostile" and person_scope:
        return (person_scope, 0, 0.0), symbol, symbol.weight * (TARGETED_FACTOR - 1)
    if symbol.kind == "hostile":
        return (0, OBJECT_REACH, symbol.weight), symbol, 0.0
    object_scope = _decrement_scope(object_scope, symbol)
    state = (
        _decrement_scope(person_scope, symbol),
        object_scope,
        pending_weight if object_scope else 0.0,
    )
    return state, symbol, 0.0


def _decrement_scope(scope: int, symbol: Symbol) -> int:
    return 0 if symbol.kind in (STOP, LINE) else max(scope - 1, 0)
